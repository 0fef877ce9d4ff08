-- The trades with an outcome, and whether the side bought came true.
SELECT *, side IS NOT DISTINCT FROM if(resolved_yes, 'YES', 'NO') AS won FROM ${conform_ledger}
    WHERE resolved_yes IS NOT NULL
