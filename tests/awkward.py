"""Generate a small dataset of edge-case values.

All data is synthetic, including the deliberately malformed response bodies. Values are sampled from
short lists to produce duplicate keys, tied timestamps and skew (one product has a third of the rows).
"""

import json
import random
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path

from reviewlake.dataset import TABLES
from tests.builders import write_parquet_file


def to_nfd(text: str) -> str:
    return unicodedata.normalize("NFD", text)


# Falls in New York's daylight saving gap, so a time zone conversion will shift it.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)

BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 500_000)
EDGE_CASE_TIMESTAMPS = [None, DST_GAP_TIMESTAMP, BEFORE_EPOCH] * 5 + [
    datetime.min,
    datetime.max,
]
ITEM_IDS = [7, 7, 7, 7, 1, 12, 0, -5, 2**63 - 1, None, *range(20, 24)]
STRING_ITEM_IDS = [
    "7",
    "7",
    "007",
    "1",
    "12",
    "20",
    "31",
    "x",
    "12.0",
    "12\n",
    "",
    "9" * 19,
    "٣",
    None,
]
REVIEWER_NAMES = [
    "an",
    "an ",
    " an",
    "An",
    "anon",
    "k***a",
    "23x",
    "3x",
    "",
    "n" * 201,
    "👍" * 200,
    None,
]
RATINGS = [1, 1, 2, 3, 4, 5, 5, 5, 5, 0, 6, None]
TITLES = [
    "Kem Orlumé sáng da 50ml",
    to_nfd(" KEM ORLUMÉ sáng da 50ml "),
    "Kem Orlumé sáng da 50ml mới",
    "Kem Orlumé sáng da",
    "Gel Ilva Lab 30g",
    "Gel Ilva Lab",
    "Gel Ilva (a+b) 30g",
    "🌿",
    "",
    None,
]
PHRASES = [
    "not good",
    "not not bad",
    "NOT... 5 GOOD",
    "rất tốt",
    to_nfd("không tốt"),
    "fake",
    "FAKE!",
    "faker",
    "𝐚fake",
    "👍fake",
    to_nfd("Hàng Giả"),
    "hàng giảm giá",
    "ship chậm",
    "shipper",
    "c++ (box)",
    "line one\r\n\r\nline two",
]
SHORT_COMMENTS = [
    "",
    " ab ",
    "abc",
    "abcd",
    "tốt",
    to_nfd("tốt"),
    "\tab\n",
    "\xa0ab\xa0",
    None,
]
PRICES = [
    "₫189.000",
    "189,000 VND",
    "₫99.000 - ₫120.000",
    "1..5",
    "9" * 12,
    "9" * 13,
    "free",
    None,
]
DELIVERIES = ["2-4 ngày", "05", "1 ngày", "in 9 days.", "1" * 10, "٣ ngày", "", None]
SCORES = [
    1.0,
    -1.0,
    0.5,
    0.0001,
    -0.0001,
    0.12345,
    -0.0,
    float("nan"),
    float("inf"),
    None,
]
LABELS = [
    "positive",
    "positive",
    "negative",
    "negative",
    "negative",
    "neutral",
    "Positive",
    None,
]
MALFORMED_BODIES = [
    "",
    " \n\xa0",
    "{}",
    "[]",
    "null",
    '{"error": 9, "data": null, "model": null}',
    '{"data": [], "model": "down"}',
    '{"data": {"ratings": [{"comment": "cut off"}',
    '{"data": {"ratings": [{"comment": "then a page"}]}} <html>',
    '{"data": {"ratings": [{"comment": "then more"}]}}],"x":[1',
    '{"data": {"ratings": [{"comment": "then an end"}]}}],"closed":true}<html>',
    '[{"data": {"ratings": [{"comment": "in an array"}]}}]',
    "{'data': {'ratings': [{'comment': 'single quotes'}]}}",
    None,
]


def write_dataset(output_dir: Path, seed: int = 0, size: int = 600) -> str:
    """Write all input tables under ``output_dir`` and return the dataset directory path."""
    rng = random.Random(seed)
    staged_rows = [_generate_staged_row(rng, index) for index in range(2 * size)]
    payloads = [_generate_payload(rng, index) for index in range(size // 3)]
    requests = _generate_requests(rng, size)
    responses = [
        _generate_response(rng, index, rng.choice(requests))
        for index in range(size // 8)
    ]
    lexicon = {"good": "positive", "tốt": "positive", to_nfd("tốt"): "positive"}
    lexicon |= {
        "bad": "negative",
        "fake": "negative",
        "not": "negator",
        "không": "negator",
    }
    keywords = [
        ("ship", "delivery"),
        ("chậm", "delivery"),
        ("ship", "box"),
        ("c++ (box)", "box"),
    ]
    tables = {
        "shopee_raw": [
            _generate_raw_row(rng, index, "shopee", ITEM_IDS) for index in range(size)
        ],
        "lazada_raw": [
            _generate_raw_row(rng, index, "lazada", STRING_ITEM_IDS)
            for index in range(size)
        ],
        "staged_reviews": staged_rows + rng.sample(staged_rows, size // 10),
        "payloads": payloads + rng.sample(payloads, size // 30),
        "fetch_ledger": [
            _generate_checkpoint(rng, payload)
            for payload in rng.sample(payloads, size // 50)
        ],
        "label_requests": requests,
        "label_responses": responses + rng.sample(responses, size // 80),
        "lake_files": [_generate_file_entry(rng, index) for index in range(size // 4)],
        "target_brands": [
            {"brand": brand, "search_order": order}
            for brand, order in [
                ("Ilva", 1),
                ("Ilva Lab", 2),
                ("(a+b)", 3),
                ("Orlumé", 3),
            ]
        ],
        "sentiment_lexicon": [
            {"term": term, "kind": kind} for term, kind in lexicon.items()
        ],
        "topic_keywords": [
            {"keyword": keyword, "topic": topic} for keyword, topic in keywords
        ],
    }
    for name, rows in tables.items():
        write_parquet_file(
            output_dir / f"{name}.parquet", TABLES[name], rng.sample(rows, len(rows))
        )
    return str(output_dir)


def _generate_comment(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(SHORT_COMMENTS)
    return rng.choice(["", " "]) + ", ".join(rng.choices(PHRASES, k=rng.randint(1, 3)))


def _generate_raw_row(
    rng: random.Random, index: int, platform: str | None, item_ids: list
) -> dict:
    typical_time = datetime(2026, 1, 31, 23, 59, 59) + timedelta(
        hours=12 * rng.randint(-40, 40)
    )
    return {
        "ingest_seq": index - 5,
        "ingest_ts": DST_GAP_TIMESTAMP
        + timedelta(hours=rng.choice([0, 1, 22, 23, 24, 45, 46])),
        "platform": platform,
        "brand": rng.choice(["Ilva", "Orlumé", "unknown", "", None]),
        "item_id": rng.choice(item_ids),
        "product_name": rng.choice(TITLES),
        "skin_type": rng.choice(["dry", "", None]),
        "total_like": rng.choice([0, 3, 2**31 - 1, None]),
        "formula": rng.choice(["Gel", " Gel ", "Kem", " ", None]),
        "time_delivery": rng.choice(DELIVERIES),
        "price": rng.choice(PRICES),
        "flash_sale": rng.choice(["Yes", "No", "No", "yes", None]),
        "rating": rng.choice(RATINGS),
        "comment": _generate_comment(rng),
        "reviewer_name": rng.choice(REVIEWER_NAMES),
        "review_time": (
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.4 else typical_time
        ),
    }


def _generate_staged_row(rng: random.Random, index: int) -> dict:
    platform = rng.choice(
        ["shopee"] * 6 + ["lazada"] * 4 + ["Shopee", "", "a/b=c", None]
    )
    row = _generate_raw_row(rng, index, platform, ITEM_IDS)
    review_time = rng.choice([row["review_time"]] * 9 + [None])
    return row | {
        "ingest_ts": row["ingest_ts"]
        - timedelta(days=rng.choice([0, 1, 13, 14, 29, 30, 40])),
        "sentiment_score": rng.choice(SCORES),
        "sentiment_label": rng.choice(LABELS),
        "review_date": review_time and review_time.date(),
        "year_month": rng.choice([review_time and f"{review_time:%Y-%m}"] * 9 + [""]),
    }


def _generate_payload(rng: random.Random, payload_id: int) -> dict:
    platform = rng.choice(["shopee"] * 5 + ["lazada"] * 4 + ["other"])
    kind = rng.choice(["reviews"] * 5 + ["search_json", "search_html", "ping"])
    generate_body = (
        _generate_review_body if kind == "reviews" else _generate_search_body
    )
    return {
        "payload_id": payload_id,
        "platform": platform,
        "kind": kind,
        "brand": rng.choice(["Ilva", None]),
        "item_id": rng.choice(["7", "7", "007", None, *map(str, range(8))]),
        "fetched_at": DST_GAP_TIMESTAMP
        + timedelta(hours=rng.randint(-2, 26), milliseconds=payload_id % 3),
        "body": (
            rng.choice(MALFORMED_BODIES)
            if rng.random() < 0.3
            else generate_body(rng, platform)
        ),
    }


def _generate_sparse_object(rng: random.Random, **fields) -> dict:
    """Return ``fields`` with some entries randomly dropped or set to null."""
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.1
    }
    return {
        name: value if rng.random() > 0.1 else None
        for name, value in sampled_fields.items()
    }


def _generate_review_body(rng: random.Random, platform: str) -> str:
    def generate_review() -> dict | None:
        text = rng.choice(
            [_generate_comment(rng)] * 4 + ["\u3000 \n", "\u2003padded\x85"]
        )
        name = rng.choice(REVIEWER_NAMES)
        if platform == "shopee":
            rating = rng.choice(RATINGS)
            timestamp = rng.choice([0, -1, 1_772_937_000])
            fields = {
                "comment": text,
                "author_username": name,
                "rating_star": rating,
                "ctime": timestamp,
            }
            return _generate_sparse_object(rng, **fields, liked_count=2)
        rating = rng.choice(
            [5, 1, "4", " +3 ", "-1", "4.7", 4.5, "n/a", "", True, 10**12]
        )
        fields = _generate_sparse_object(
            rng, reviewContent=text, buyerName=name, rating=rating
        )
        return rng.choice([fields] * 9 + [None])

    reviews = [generate_review() for _ in range(rng.choice([0, 1, 2, 3, 4, 52]))]
    outer_key, inner_key = (
        ("data", "ratings") if platform == "shopee" else ("model", "items")
    )
    body = {outer_key: {inner_key: reviews}}
    return json.dumps({"data": "unrelated"} | body, ensure_ascii=rng.random() < 0.5)


def _generate_search_body(rng: random.Random, platform: str) -> str:
    def generate_result() -> dict:
        item_id = rng.randrange(12)
        title = rng.choice([*TITLES, 'the "mini" size'])
        if platform == "lazada":
            return _generate_sparse_object(rng, itemId=str(item_id), name=title)
        fields = _generate_sparse_object(rng, itemid=item_id, shopid=9, name=title)
        nested = {"itemid": 99, "item_basic": fields}
        return rng.choice([fields, {"item_basic": None} | fields, nested])

    results = [generate_result() for _ in range(rng.choice([0, 2, 13]))]
    body = rng.choice(
        [{"data": {"items": results}}, {"data": {"items": []}, "items": results}]
    )
    return json.dumps(
        body, separators=rng.choice([(",", ":"), (",", ":"), (", ", " :\n")])
    )


def _generate_checkpoint(rng: random.Random, payload: dict) -> dict:
    age = timedelta(hours=23, microseconds=rng.choice([-1, 0, 1]))
    item_id = payload["item_id"] or "None"
    return payload | {"item_id": item_id, "fetched_at": payload["fetched_at"] - age}


def _generate_requests(rng: random.Random, size: int) -> list[dict]:
    rows = []
    sent_at = datetime(2026, 3, 7, 23, 59, 30)
    for request_id in range(size // 10):
        sent_at += timedelta(
            seconds=rng.choice([0, 2, 4.099999, 4.1, 4.1, 9, 900 * (request_id > 12)])
        )
        for line_no in rng.choice([[1], [1, 2], [1, 2, 3], [-1, 0, 1], [2, 60]]):
            platform = rng.choice(["shopee", "lazada"])
            review_ref = {"platform": platform, "ingest_seq": rng.randint(-9, 30)}
            rows.append(
                {
                    "request_id": request_id,
                    "line_no": line_no,
                    "sent_at": sent_at,
                    **review_ref,
                }
            )
    return rows


def _generate_response(rng: random.Random, response_id: int, request: dict) -> dict:
    lines = [
        "1. Positive",
        "NEGATIVE",
        "not positive, negative",
        "Here you are:",
        "",
        " \xa0",
    ]
    text = rng.choice(["\n", "\r\n", "\r"]).join(
        rng.choices(lines, k=rng.randint(0, 4))
    )
    delay = timedelta(seconds=rng.choice([-1, 0, 0.0019, 5, 5, 300, 300.000001, 2400]))
    return {
        "response_id": response_id,
        "request_id": rng.choice([request["request_id"]] * 9 + [-1]),
        "received_at": request["sent_at"] + delay,
        "response": rng.choice([text] * 4 + [None]),
    }


def _generate_file_entry(rng: random.Random, index: int) -> dict:
    prefixes = [
        "raw/shopee/run/",
        "raw/lazada/",
        "raw/Shopee/",
        "raw/shopee/_tmp/",
        "Raw/",
        "/",
        "",
    ]
    name_template = rng.choice(
        ["{}.parquet", "{}.parquet", "{}.parquet.tmp", "_{}", ".{}.crc"]
    )
    return {
        "object_key": rng.choice(prefixes) + name_template.format(index),
        "size_bytes": rng.choice([0, 10, 2**40]),
        "modified_at": DST_GAP_TIMESTAMP + timedelta(hours=22 * rng.randint(-9, 9)),
    }
