"""Test the built-in reports on small synthetic datasets against hand-calculated results."""

import json
from datetime import date, datetime, timedelta

import pytest

from reviewlake import queries
from reviewlake.dataset import TABLES
from tests.builders import INGEST_TS, review, collect_sorted_rows, write_parquet_file

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
APRIL = datetime(2026, 4, 2)

# Item 1 was last reviewed under the brand Ilva; item 2 has no brand.
BRANDED_REVIEWS = [
    review(1, brand="old", product_name="ILVA gel", sentiment_score=0.5),
    review(
        2, brand="old", product_name="Ilva Lab", rating=2, sentiment_label="negative"
    ),
    review(
        3,
        brand="Ilva",
        review_time=APRIL,
        rating=4,
        sentiment_label=None,
        sentiment_score=0.1,
    ),
    review(4, item_id=2, sentiment_score=0.25),
    review(
        5, platform="lazada", brand="Ilva", product_name="ilva", sentiment_score=-0.25
    ),
    review(6, rating=9),
]


def make_negative_review(comment: str, **overrides) -> dict:
    return review(0, comment=comment, sentiment_label="negative", **overrides)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables: list[dict]) -> list[tuple]:
        for table_name, rows in tables.items():
            write_parquet_file(
                tmp_path / f"{table_name}.parquet", TABLES[table_name], rows
            )
        return collect_sorted_rows(queries.by_name()[name](spark, str(tmp_path)))

    return run_report


def test_share_of_voice_uses_latest_brand_per_product(report):
    one_third_pct = pytest.approx(100 / 3)
    assert report("brand_share_of_voice", staged_reviews=BRANDED_REVIEWS) == [
        ("lazada", "Ilva", 1, 100, 100, 0, 0),
        ("shopee", "Ilva", 3, 75, one_third_pct, one_third_pct, 0),
        ("shopee", "unknown", 1, 25, 100, 0, 0),
    ]


def test_brand_performance_aggregates_across_platforms(report):
    assert report("brand_performance", staged_reviews=BRANDED_REVIEWS) == [
        ("Ilva", "2026-02", 2, 3, 4, 0.125, 2, 1, 0, 66.67),
        ("Ilva", "2026-04", 1, 1, 4, 0.1, 0, 0, 0, 0),
        ("unknown", "2026-02", 1, 1, 5, 0.25, 1, 0, 0, 100),
    ]


def test_platform_gap_matches_longest_brand_in_product_name(report):
    brands = [
        {"brand": "Ilva", "search_order": 1},
        {"brand": "Ilva Lab", "search_order": 2},
    ]
    assert report(
        "brand_platform_gap", staged_reviews=BRANDED_REVIEWS, target_brands=brands
    ) == [
        ("Ilva", "2026-02", 1, 1, 0.5, -0.25, 0.75),
        ("Ilva Lab", "2026-02", 1, 0, None, None, None),
    ]


def test_monthly_trends_compare_with_previous_month_with_reviews(report):
    assert report("monthly_trends", staged_reviews=BRANDED_REVIEWS) == [
        ("lazada", "2026-02", 1, 5, -0.25, 1, 0, 0, 100, None, None, None),
        ("shopee", "2026-02", 3, 4, 0.375, 2, 1, 0, 66.67, None, None, None),
        ("shopee", "2026-04", 1, 4, 0.1, 0, 0, 0, 0, "2026-02", -2, -66.67),
    ]


def test_complaint_terms_count_once_per_review_and_rank_by_lift(report):
    rows = [
        make_negative_review("Leaky leaky box"),
        make_negative_review("leaky box, late"),
        make_negative_review("box leaky late"),
    ]
    rows += [review(1, comment="nice box")]
    assert report("complaint_terms", staged_reviews=rows) == [
        ("unknown", 1, "leaky", 3, 0, pytest.approx(2.4)),
        ("unknown", 2, "box", 3, 1, pytest.approx(1.2)),
    ]


def test_complaint_topics_match_whole_words_and_count_once_per_topic(report):
    topics = {"late": "delivery", "ship": "delivery", "box": "packaging"}
    keywords = [
        {"keyword": keyword, "topic": topic} for keyword, topic in topics.items()
    ]
    rows = [
        make_negative_review("Late ship, bad box"),
        make_negative_review("chocolate"),
        review(1, comment="late"),
    ]
    rows += [make_negative_review("box torn", flash_sale="Yes")]
    assert report("complaint_topics", staged_reviews=rows, topic_keywords=keywords) == [
        ("unknown", False, "delivery", 1, 50),
        ("unknown", False, "other", 1, 50),
        ("unknown", False, "packaging", 1, 50),
        ("unknown", True, "packaging", 1, 100),
    ]


def test_call_health_distinguishes_missing_failed_and_misaligned_responses(report):
    request_lines = [(1, 1, 0), (2, 1, 4.1), (3, 1, 8), (3, 2, 8), (4, 1, 60)]
    requests = [
        {
            "request_id": request_id,
            "line_no": line_no,
            "sent_at": INGEST_TS + seconds * SECOND,
        }
        for request_id, line_no, seconds in request_lines
    ]
    response_data = [
        (2, None),
        (3, "positive"),
        (4, "a\nb"),
        (4, "\nneutral\n "),
        (9, "stray"),
    ]
    responses = [
        {
            "response_id": i,
            "request_id": request_id,
            "received_at": INGEST_TS,
            "response": text,
        }
        for i, (request_id, text) in enumerate(response_data)
    ]
    actual = report(
        "label_call_health", label_requests=requests, label_responses=responses
    )
    assert actual == [(INGEST_TS.date(), 4, 5, 1, 1, 1, 1, False)]


def test_recovered_rejects_match_first_strictly_later_valid_record(report):
    versions = [(1, 0, 0), (2, 0, 5), (4, 1, 5), (3, 1, 5), (5, 1, 0)]
    rows = [
        review(
            ingest_seq,
            reviewer_name="an",
            ingest_ts=INGEST_TS + hours * HOUR,
            rating=rating,
        )
        for ingest_seq, hours, rating in versions
    ]
    actual = report("recovered_rejects", shopee_raw=rows)
    assert actual == [("shopee", 1, 1, INGEST_TS, 3, INGEST_TS + HOUR)]


def test_arrival_calendar_shows_gaps_and_ignores_temporary_and_empty_files(report):
    listing = [
        ("shopee/a.parquet", 5, 0),
        ("shopee/b.parquet", 6, 0),
        ("lazada/c.parquet", 7, 2),
    ]
    listing += [
        ("shopee/_tmp/d.parquet", 1, 1),
        ("shopee/e.parquet", 0, 1),
        ("shopee/f.tmp", 1, 9),
    ]
    files = [
        {
            "object_key": f"raw/{key}",
            "size_bytes": size,
            "modified_at": INGEST_TS + days * DAY,
        }
        for key, size, days in listing
    ]
    assert report("raw_arrival_calendar", lake_files=files) == [
        ("lazada", date(2026, 3, 1), 0, 0, None),
        ("lazada", date(2026, 3, 2), 0, 0, None),
        ("lazada", date(2026, 3, 3), 1, 7, 0),
        ("shopee", date(2026, 3, 1), 2, 11, 0),
        ("shopee", date(2026, 3, 2), 0, 0, 1),
        ("shopee", date(2026, 3, 3), 0, 0, 2),
    ]


def test_collection_yield_deduplicates_payloads(report):
    ratings_json = json.dumps(
        {"data": {"ratings": [{"comment": "fine"}, {"comment": ""}]}}
    )
    base_payload = {
        "platform": "shopee",
        "kind": "reviews",
        "fetched_at": INGEST_TS + SECOND,
    }
    payloads = [
        base_payload | {"payload_id": payload_id, "item_id": item_id, "body": body}
        for payload_id, item_id, body in [
            (1, "7", ratings_json),
            (1, "7", ratings_json),
            (2, "7", "{}"),
            (3, None, "<p>"),
        ]
    ]
    assert report("collection_yield", payloads=payloads) == [
        ("shopee", INGEST_TS, 3, 1, 1, 1, 2, 1)
    ]
