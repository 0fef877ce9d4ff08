"""Test payload decoding and tick sampling. All payloads, including the malformed ones, are synthetic."""

from __future__ import annotations

import json

import pytest

from candleodds.operators import bars, feeds, markets, sampling
from candleodds.sources import schemas
from tests.building import BASE_CANDLE_TS, at, make_df, values


def _make_response_json(
    outcomes=("Up", "Down"), tokens=("y", "n"), prices=(), **fields
):
    list_fields = {
        "outcomes": outcomes,
        "clobTokenIds": tokens,
        "outcomePrices": prices,
    }
    return json.dumps(
        {name: json.dumps(items) for name, items in list_fields.items()} | fields
    )


def _make_quote_event(price, token="y", event_type="best_bid_ask"):
    return {
        "event_type": event_type,
        "asset_id": token,
        "best_ask" if event_type == "best_bid_ask" else "price": price,
    }


def _decode_requested_markets(spark, *responses):
    return markets.summarize_market_responses(
        markets.decode_responses(make_df(spark, schemas.MARKET_RESPONSES, *responses))
    )


@pytest.fixture
def catalog(spark):
    return markets.catalog(
        _decode_requested_markets(
            spark,
            *(
                {"payload": _make_response_json(), "candle_ts": BASE_CANDLE_TS + s}
                for s in (0, 300, 900)
            ),
        )
    )


def test_drops_only_invalid_events_and_preserves_event_indexes(spark, catalog):
    mixed_events = [
        _make_quote_event("x"),
        3,
        _make_quote_event(0.39, "n", "price_change"),
        _make_quote_event("0.5", "y", "book"),
        _make_quote_event("0.5", "other"),
        _make_quote_event("7"),
    ]
    payloads = [
        "PONG",
        "{bad",
        None,
        "",
        json.dumps(_make_quote_event("0.62")) + "]",
        json.dumps(_make_quote_event("0.62")),
        json.dumps(mixed_events),
    ]
    messages_df = make_df(
        spark,
        schemas.FEED_MESSAGES,
        *({"payload": text} for text in payloads),
        venue="operator",
    )
    quotes_df = feeds.decode_quotes(
        messages_df.union(messages_df), catalog.filter(f"candle_ts = {BASE_CANDLE_TS}")
    )
    assert values(
        quotes_df, "seq", "event_index", "side", "price", order="seq event_index"
    ) == [
        (5, 0, "YES", 0.62),
        (6, 2, "NO", 0.39),
        (6, 5, "YES", 7.0),
    ]


def test_decodes_spot_prices_with_venue_specific_schemas(spark):
    payloads = [
        ("binance", '{"p":"1.5"}'),
        ("coinbase", '{"type":"ticker","price":"2.5"}'),
        ("kraken", '{"channel":"ticker","data":[{"last":3.5},{"last":9}]}'),
        (
            "operator",
            '{"event_type":"crypto\\u005fprice","asset_id":"btc/usd","price":"4.5"}',
        ),
        ("operator", '{"event_type":"crypto_price","asset_id":"eth/usd","price":"9"}'),
        ("binance", '[{"p":"9"}]'),
        ("coinbase", '{"type":"match","price":"9"}'),
        ("kraken", '{"channel":"ticker","data":[]}'),
        ("Binance", '{"p":"9"}'),
    ]
    messages_df = make_df(
        spark,
        schemas.FEED_MESSAGES,
        *({"venue": venue, "payload": text} for venue, text in payloads),
    )
    assert values(
        feeds.decode_spot_prices(messages_df), "venue", "price", order="seq"
    ) == [
        ("binance", 1.5),
        ("coinbase", 2.5),
        ("kraken", 3.5),
        ("oracle", 4.5),
    ]


def test_catalog_requires_yes_and_no_token_ids(spark):
    payloads = {
        "reversed": _make_response_json(
            ("Down", "UP"), ("t1", "t2"), conditionId="0xa"
        ),
        "last_wins": _make_response_json(
            ("Yes", "No", "Up", "Down"), ("t1", "t2", "t3")
        ),
        "unknown_labels": _make_response_json(("A", "B")),
        "untrimmed": _make_response_json((" Up", "Down")),
        "empty_token": _make_response_json(tokens=("", "n")),
        "not_encoded": '{"outcomes":["Up","Down"],"clobTokenIds":["y","n"]}',
    }
    requested_df = _decode_requested_markets(
        spark, *({"series": name, "payload": text} for name, text in payloads.items())
    )
    assert values(
        markets.catalog(requested_df),
        "market_id",
        "yes_token_id",
        "no_token_id",
        order="series",
    ) == [
        (f"last_wins-{BASE_CANDLE_TS}", "t3", "t2"),
        ("0xa", "t2", "t1"),
    ]
    assert markets.filter_unlisted_markets(requested_df).count() == 4


def test_verdict_requires_threshold_price_within_resolution_window(spark):
    cases = [
        ("0.99", 300, True),
        ("0.01", 590, False),
        ("0.98", 400, None),
        ("1", 299.999999, None),
        ("1", 590.000001, None),
    ]
    responses = (
        {"payload": _make_response_json(prices=(price, "0")), "received_at": at(second)}
        for price, second, _ in cases
    )
    decoded_df = markets.decode_responses(
        make_df(spark, schemas.MARKET_RESPONSES, *responses)
    )
    assert values(decoded_df, "verdict", order="seq") == [
        verdict for *_, verdict in cases
    ]


def test_normalizes_bars_from_all_venue_formats(spark):
    pages = {
        "binance": [
            [BASE_CANDLE_TS * 1000, "1", "1", "1", "1", "1"],
            [BASE_CANDLE_TS * 1000, "100", "103", "99", "102", "5"],
            [0, "1"],
        ],
        "coinbase": [
            [BASE_CANDLE_TS, 99, 103, 100, 102, 5],
            [BASE_CANDLE_TS, 1, 1, 1, None, 1],
            "junk",
        ],
        "kraken": {
            "result": {
                "XBTZUSD": [[BASE_CANDLE_TS, "100", "103", "99", "102", "n/a", "5", 7]]
            }
        },
    }
    pages_df = make_df(
        spark,
        schemas.BAR_PAGES,
        *(
            {"venue": venue, "payload": json.dumps(page)}
            for venue, page in pages.items()
        ),
    )
    assert (
        values(bars.decode_bars(pages_df), "open_time", *schemas.OHLCV)
        == [(at(0), 100, 103, 99, 102, 5)] * 3
    )


def test_sampling_resets_quotes_per_market_and_forward_fills_spot_prices(
    spark, catalog, any_size
):
    messages = [
        (-1000, "binance", {"p": "50"}),
        (-1, "operator", _make_quote_event("0.1")),
        (2.5, "operator", [_make_quote_event("0.2"), _make_quote_event("0.3")]),
        (3.5, "binance", {"p": "51"}),
        (3.500001, "operator", _make_quote_event("0.4")),
        (299.9, "binance", {"p": "52"}),
        (905, "kraken", {"channel": "heartbeat"}),
    ]
    rows = (
        {"received_at": at(second), "venue": venue, "payload": json.dumps(body)}
        for second, venue, body in messages
    )
    sampled_df = sampling.sample_ticks(
        make_df(spark, schemas.FEED_MESSAGES, *rows), catalog
    )
    assert values(
        sampled_df, "datetime", "yes_price", "btc_binance", order="datetime"
    ) == [
        (at(2.5), 0.3, 50),
        (at(3.5), 0.3, 51),
        *((at(second + 0.5), 0.4, 51) for second in range(4, 300)),
        *((at(second), None, 52) for second in range(930, 1200)),
    ]


def _make_payload_variants(payload):
    """Return rows with suffixes that mimic extra JSON members or elements, followed by the unmodified payload."""
    return [
        {"payload": payload + suffix}
        for suffix in (',"x":1', ',"end":[]} junk', ',"x"', "] junk", "")
    ]


def _with_duplicate_key(payload):
    """Add a duplicate key to a JSON object. The result is still well-formed."""
    return '{"extra":1,"extra":2,' + payload[1:]
