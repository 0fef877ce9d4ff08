SELECT *, resolved_at IS NOT NULL AS archived FROM ${described_ticks}
