"""Sample ticks from two streams: WebSocket events and the operator's market listings.

The streams are joined on series and time slot, and each new row is matched against the full history of the
other stream. A market's listing can therefore arrive before, between or long after its messages.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from candleodds.functions.expressions import aggregate, union_by_name, project
from candleodds.operators import markets, sampling
from candleodds.operators.ticks import explode_overlapping_slots
from candleodds.sources.outputs import Outputs
from candleodds.sources.schemas import CANDLE_KEY, FEED_MESSAGES, SLOT_KEY, SPOT_COLUMNS
from candleodds.sources.scratch import materialize
from candleodds.sources.small import create_local_df
from candleodds.sources.tables import by_hour
from candleodds.streaming.journal import Journal

_IS_LISTING = "kind = 'response' AND listing IS NOT NULL"


class Sampler:
    """Incrementally update ``sampled_ticks`` from a ``journal`` of ``event`` and ``response`` rows.

    A market is resampled when its candle receives new rows, or when a late price in an earlier candle changes
    its forward-filled prices. Only hourly partitions from the batch's earliest row onward are reprocessed.
    """

    def __init__(self, out: Outputs, journal: Journal, candle_seconds: int):
        self.ticks = out.sampled_ticks()
        self._journal = journal
        self._seconds = candle_seconds
        empty_events = sampling.decode_price_events(
            create_local_df(out.spark, [], FEED_MESSAGES)
        )
        self._event_columns = empty_events.columns
        schema = dict(
            sampling.aggregate_slot_activity(empty_events).dtypes
        ) | dict.fromkeys(sampling.CARRIED_SPOT_COLUMNS.values(), "double")
        self._activity = out.table(
            "journal/candle_activity",
            schema,
            by_hour("timestamp_seconds(slot)"),
            CANDLE_KEY,
        )
        self._newest = out.table(
            "journal/newest_spots",
            {name: schema[name] for name in ("series", *SPOT_COLUMNS)},
        )

    def handle(
        self,
        new_rows: DataFrame,
        tag: str,
        then: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Resample the markets affected by a journaled batch and pass them to the optional ``then`` callback.

        State is committed only after the callback returns, so a replayed batch selects the same markets.
        """
        batch_activity = materialize(
            sampling.aggregate_slot_activity(new_rows.filter("kind = 'event'"))
        )
        listing_slots = new_rows.filter(_IS_LISTING).select(*SLOT_KEY)
        start_hour = min(
            map(
                int,
                self._activity.partitions_of(
                    union_by_name(batch_activity, listing_slots)
                ),
            ),
            default=math.inf,
        )
        stored_activity = self._activity.read(lambda hour: int(hour) >= start_hour)
        merged_activity = sampling.merge_activity(
            union_by_name(stored_activity, batch_activity)
        )
        filled_activity = materialize(
            sampling.forward_fill_spots(
                merged_activity, self._seconds, self._carried_into(stored_activity)
            ).select(*stored_activity.columns)
        )
        changed_activity = materialize(
            filled_activity.subtract(
                stored_activity.join(batch_activity, list(CANDLE_KEY), "left_anti")
            )
        )
        resampled_markets = self._resample(
            union_by_name(changed_activity, listing_slots), filled_activity, tag
        )
        if then:
            then(resampled_markets)
        self._activity.upsert(
            changed_activity, CANDLE_KEY, scope=changed_activity, tag=tag
        )
        spots = union_by_name(self._newest.read(), batch_activity)
        self._newest.replace(
            aggregate(
                spots, ["series"], **{spot: f"max({spot})" for spot in SPOT_COLUMNS}
            ),
            tag,
        )

    def _carried_into(self, stored_activity: DataFrame) -> DataFrame:
        """Return each series' forward-fill seed from its first candle in ``stored_activity``, or else its latest prices."""
        price_exprs = {
            carried_column: f"{spot}.price"
            for spot, carried_column in sampling.CARRIED_SPOT_COLUMNS.items()
        }
        candidates = union_by_name(
            stored_activity, project(self._newest.read(), "series", **price_exprs)
        )
        first_prices_expr = (
            f"min_by(struct({', '.join(price_exprs)}), struct(slot IS NULL, slot))"
        )
        return aggregate(candidates, ["series"], first=first_prices_expr).select(
            "series", "first.*"
        )

    def _resample(
        self, slots: DataFrame, carried_spots: DataFrame, tag: str
    ) -> DataFrame:
        listings = markets.summarize_market_responses(
            self._journal.lookup(slots).filter(_IS_LISTING)
        )
        catalog = materialize(markets.catalog(listings, self._seconds))
        overlapping_slots = explode_overlapping_slots(
            catalog.select(*CANDLE_KEY), self._seconds
        )
        events = (
            self._journal.lookup(overlapping_slots)
            .filter("kind = 'event'")
            .select(*self._event_columns)
        )
        updates = materialize(
            sampling.build_price_updates(events, catalog, self._seconds)
        )
        first_slot_aggs = {
            name: f"min_by({name}, slot)"
            for name in sampling.CARRIED_SPOT_COLUMNS.values()
        }
        carried_spots = aggregate(
            overlapping_slots.join(carried_spots.drop("candle_ts"), list(SLOT_KEY)),
            CANDLE_KEY,
            **first_slot_aggs,
        )
        market_starts = materialize(
            sampling.get_market_starts(
                sampling.candle_activity(updates).join(carried_spots, [*CANDLE_KEY]),
                catalog,
            )
        )
        ticks = sampling.resample_updates(
            updates, market_starts, candle_seconds=self._seconds
        )
        self.ticks.upsert(ticks, CANDLE_KEY, scope=market_starts, tag=tag)
        return market_starts
