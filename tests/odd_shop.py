"""Generate a small synthetic shop dataset that covers edge cases for the tests.

The data is skewed: one user, one product and one cache key each account for about a third of their
table's rows. Some IDs differ only in case or whitespace, timestamps and scores have ties, and some
raw lines and cache payloads are intentionally malformed.
"""

import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DAY_MS = 86_400_000
HOUR_MS = DAY_MS // 24
SEPTEMBER_START_MS = 1_693_526_400_000
# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
USER_IDS = [
    "hot",
    "",
    "ann",
    "Ann",
    " ann",
    "～",
    "\U0001f600",
    *(f"u{i}" for i in range(50)),
]
PRODUCT_IDS = [
    "HIT",
    "",
    "hit",
    "HIT ",
    "～",
    "\U0001f600",
    *(f"P{i}" for i in range(120)),
]

_TEXT = pa.string()
_LONG = pa.int64()
_FLOATS = pa.list_(pa.float32())
COLUMN_TYPES = {
    "reviews": {
        "user_id": _TEXT,
        "parent_asin": _TEXT,
        "rating": pa.float64(),
        "ts_ms": _LONG,
        "asin": _TEXT,
        "title": _TEXT,
        "text": _TEXT,
        "images": pa.list_(pa.struct({"url": _TEXT, "kind": _TEXT})),
        "helpful_vote": _LONG,
        "verified_purchase": pa.bool_(),
    },
    "review_lines": {"line_id": _LONG, "file_name": _TEXT, "line": _TEXT},
    "products": {
        **dict.fromkeys(
            ["parent_asin", "title", "price", "main_category", "store"], _TEXT
        ),
        "features": pa.list_(_TEXT),
        "description": pa.list_(_TEXT),
        "details": _TEXT,
    },
    "model_users": {
        "user_idx": _LONG,
        "user_id": _TEXT,
        "factors": _FLOATS,
        "embedding": _FLOATS,
    },
    "model_products": {
        "item_idx": _LONG,
        "parent_asin": _TEXT,
        "factors": _FLOATS,
        "embedding": _FLOATS,
    },
    "model_layers": {"layer": _LONG, "weights": pa.list_(_FLOATS), "bias": _FLOATS},
    "stored_lists": {
        "user_idx": _LONG,
        "recommendations": pa.list_(
            pa.struct({"item_idx": _LONG, "rating": pa.float32()})
        ),
    },
    "cache_writes": {
        "write_id": _LONG,
        "cache_key": _TEXT,
        "payload": _TEXT,
        "written_ms": _LONG,
        "ttl_seconds": _LONG,
    },
    "rec_requests": {
        "request_id": _LONG,
        "requested_ms": _LONG,
        "endpoint": _TEXT,
        "user_id": _TEXT,
        "top_k": pa.int32(),
    },
    "model_runs": {
        **dict.fromkeys(["run_id", "experiment", "run_name", "status"], _TEXT),
        "started_ms": _LONG,
        "ended_ms": _LONG,
        "params": pa.list_(pa.struct({"key": _TEXT, "value": _TEXT})),
    },
    "run_metrics": {
        "run_id": _TEXT,
        "metric": _TEXT,
        "step": _LONG,
        "metric_value": pa.float64(),
        "logged_ms": _LONG,
    },
}


def write_part_file(folder, table_name, rows, part_index):
    """Write rows to one Parquet part file of a table in the data folder."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True, parents=True)
    records = [dict(zip(COLUMN_TYPES[table_name], row)) for row in rows]
    schema = pa.schema(COLUMN_TYPES[table_name])
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part_index}.parquet"
    )


def write(folder, rows_by_table, n_files=3):
    """Write each table as `n_files` Parquet part files. Omitted tables are written empty."""
    for table_name in COLUMN_TYPES:
        for part_index in range(n_files):
            write_part_file(
                folder,
                table_name,
                rows_by_table.get(table_name, [])[part_index::n_files],
                part_index,
            )
    return str(folder)


def generate_tables(seed=7):
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    np_rng = np.random.default_rng(seed)
    reviews = _generate_reviews(rng)
    cache_writes = _generate_cache_writes(rng)
    runs = _generate_runs(rng)
    return {
        "reviews": reviews,
        "review_lines": _generate_review_lines(rng, reviews),
        "products": _generate_products(rng),
        "model_users": _generate_vocabulary(np_rng, USER_IDS[:40] + ["never wrote"]),
        "model_products": _generate_vocabulary(
            np_rng, PRODUCT_IDS[115::-1] + ["never sold"]
        ),
        "model_layers": _generate_layers(np_rng),
        "stored_lists": _generate_stored_lists(rng),
        "cache_writes": cache_writes,
        "rec_requests": _generate_requests(rng, cache_writes),
        "model_runs": runs,
        "run_metrics": _generate_metrics(rng, runs),
    }


def _skewed_choice(rng, values):
    return (
        values[0]
        if rng.random() < 1 / 3
        else values[int(len(values) * rng.random() ** 2)]
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.05 else value


def _generate_reviews(rng):
    rows = []
    for _ in range(500):
        day = rng.randrange(17_500, 19_500, 20)
        timestamp = rng.choice(
            [day * DAY_MS] * 20 + [day * DAY_MS - 1] * 5 + [day * 86_400, -day]
        )
        rating = rng.choice([5.0, 5.0, 5.0, 4.0, 4.0, 3.0, 2.0, 1.0, 0.0, 3.5, 6.0])
        core_values = (
            _skewed_choice(rng, USER_IDS),
            _skewed_choice(rng, PRODUCT_IDS),
            rating,
            timestamp,
        )
        images = [{"url": "a.jpg", "kind": "photo"}] * rng.randrange(2)
        rows.append(
            (
                *(_maybe_null(rng, v) for v in core_values),
                "V",
                "t",
                "a\nb",
                images,
                0,
                True,
            )
        )
    latest_ms = 19_600 * DAY_MS
    rows += [
        ("newcomer", "HIT", 5.0, latest_ms),
        ("ann", "NEW", 4.0, latest_ms),
        ("ann", "UNRATED", None, 5),
    ]
    rows += [("u1", "P1", 4.0, 18_000 * DAY_MS)] * 60 + rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _generate_review_lines(rng, reviews):
    valid_record = {
        "user_id": "ann",
        "parent_asin": "HIT",
        "rating": 4,
        "timestamp": SEPTEMBER_START_MS,
    }
    edge_case_values = [
        None,
        "5",
        5,
        5.5,
        -1,
        2**63,
        True,
        [],
        [1, 2],
        {"a": 1},
        "é\n\U0001f600",
    ]
    fields = [
        *valid_record,
        "asin",
        "title",
        "text",
        "images",
        "helpful_vote",
        "verified_purchase",
        "x.y",
    ]
    records = [
        {**valid_record, field: value} for field in fields for value in edge_case_values
    ]
    records += [
        {k: v for k, v in valid_record.items() if k != missing_field}
        for missing_field in valid_record
    ]
    records += [
        {},
        {"User_id": "ann"},
        {"void": None, "n": 1, "box": {}, "on": True},
        {"n": 1e30},
    ]
    records += [
        dict(zip(valid_record, (*r[:2], 1.0, r[3]))) for r in rng.choices(reviews, k=60)
    ]
    for _ in range(200):
        timestamp = SEPTEMBER_START_MS + rng.randrange(40) * HOUR_MS
        values = (
            _skewed_choice(rng, USER_IDS),
            _skewed_choice(rng, PRODUCT_IDS),
            rng.randint(1, 5),
            timestamp,
        )
        records.append(dict(zip(valid_record, values)))
    lines = [json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records]
    valid_json = json.dumps(valid_record)
    lines += [
        "",
        " \t",
        "null",
        "17",
        '"ann"',
        "<html>",
        valid_json[:30],
        f" {valid_json}\t",
        f"[{valid_json}]",
    ]
    lines += [
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"{valid_json} x",
        f"{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    rng.shuffle(lines)
    rows = [(i, f"part-{i % 3}.jsonl", line) for i, line in enumerate(lines)]
    return rows + [(1000, "blank.jsonl", " "), (1001, "broken.jsonl", "{")]


def _generate_products(rng):
    prices = [
        "12.99",
        "7",
        " 7.5 ",
        "None",
        "from 9.99",
        "1,299.00",
        "",
        None,
        "1e3",
        ".5",
        "5\n",
    ]
    categories = ["Hair"] * 4 + ["hair", "Hair ", "", "Unknown", None]
    asins = (
        PRODUCT_IDS[:90]
        + ["never sold"]
        + [_skewed_choice(rng, PRODUCT_IDS) for _ in range(80)]
    )
    return [
        (
            asin,
            rng.choice(["Comb", "", None]),
            rng.choice(prices),
            rng.choice(categories),
            "S",
        )
        for asin in asins
    ]


def _generate_vocabulary(np_rng, ids):
    rows = []
    for i, entity_id in enumerate(ids):
        vectors = (
            np_rng.random(10) ** 2 * np_rng.uniform(0.5, 2),
            np_rng.normal(0, 0.3, 64),
        )
        if i % 5 == 4:
            vectors = rows[i // 2][2:]
        factors = {3: None, 7: np.zeros(10)}.get(i % 17, vectors[0])
        rows.append((2 * i, entity_id, factors, vectors[1]))
    return [
        (idx, entity_id, _to_float32_list(factors), _to_float32_list(embedding))
        for idx, entity_id, factors, embedding in rows
    ]


def _to_float32_list(values):
    return None if values is None else values.astype(np.float32).tolist()


def _generate_layers(np_rng):
    shapes = {3: (1, 64), 1: (128, 129), 2: (64, 128)}
    return [
        (
            layer,
            _to_float32_list(np_rng.normal(0, 0.15, shape)),
            _to_float32_list(np_rng.normal(0, 0.2, shape[0])),
        )
        for layer, shape in shapes.items()
    ]


def _generate_stored_lists(rng):
    rows = []
    for user_idx in [*range(4, 60), 999]:
        items = rng.sample(range(60), rng.choice([0, 1, 8, 25, 60]))
        # Odd multiples of 1/32 are exact ties when rounding scores to four decimal places.
        scores = sorted((rng.randrange(120, 160) / 32 for _ in items), reverse=True)
        rows.append(
            (user_idx, [{"item_idx": i, "rating": s} for i, s in zip(items, scores)])
        )
    return rows


def _generate_cache_writes(rng):
    keys = [f"recs:als:{user_id}" for user_id in USER_IDS[:30]] + [
        "RECS:als:ann",
        "recs:other",
        "session:1",
    ]
    rows = []
    for write_id in rng.sample(range(1000), 200):
        asins = rng.sample(PRODUCT_IDS, rng.choice([1, 4, 15]))
        valid_json = json.dumps(
            [{"asin": asin, "score": rng.choice([5, 4.25])} for asin in asins]
        )
        invalid_payloads = [
            "[]",
            "",
            "null",
            valid_json[:-1],
            f"{valid_json} x",
            '{"asin": "HIT", "score": 1}',
        ]
        key = "recs:cold_start" if rng.random() < 0.08 else _skewed_choice(rng, keys)
        written_ms = SEPTEMBER_START_MS + rng.randrange(200) * HOUR_MS // 4
        payload = rng.choice([valid_json] * 12 + [f" {valid_json} "] + invalid_payloads)
        rows.append(
            (write_id, key, payload, written_ms, rng.choice([900, 7200, 604_800]))
        )
    return rows


def _generate_requests(rng, cache_writes):
    rows = []
    for request_id in range(400):
        _, key, _, written_ms, ttl_seconds = rng.choice(cache_writes)
        requested_ms = (
            written_ms
            + rng.choice([0, 0, 1000 * ttl_seconds])
            + rng.choice([-1, 0, 1, HOUR_MS])
        )
        user_id = rng.choice(
            [key.removeprefix("recs:als:"), _skewed_choice(rng, USER_IDS)]
        )
        endpoint = rng.choice(
            ["recommendations"] * 5 + ["popular", "popular", "stats", "Popular"]
        )
        top_k = rng.choice([None, -1, 0, 1, 5, 10, 150, 2**31 - 1])
        rows.append(
            (request_id, requested_ms, endpoint, _maybe_null(rng, user_id), top_k)
        )
    rows += rng.choices(rows, k=40) + [rows[0]] * 50
    rng.shuffle(rows)
    return rows


def _generate_runs(rng):
    rows = []
    for _ in range(50):
        hyperparams = {
            "rank": rng.choice(["10", "50"]),
            "regParam": rng.choice(["0.1", "0.10"]),
        }
        params = [
            {"key": k, "value": v}
            for k, v in hyperparams.items()
            if rng.random() < 0.85
        ]
        experiment = rng.choice(["als", "als", "als", "neural", "neural", "ALS"])
        run_name = rng.choice(["run", "", None])
        status = rng.choice(["FINISHED", "FAILED"])
        run_id = f"{rng.getrandbits(128):032x}"
        rows.append(
            (run_id, experiment, run_name, status, rng.randrange(3), None, params)
        )
    return rows


def _generate_metrics(rng, runs):
    metric_names = ["rmse", "mae", "train_rmse", "val_rmse"]
    metric_values = [1.03125, 1.5, 1.23456, float("nan")]
    rows = [
        (
            run[0],
            rng.choice(metric_names),
            rng.randrange(4),
            rng.choice(metric_values),
            rng.randrange(2),
        )
        for run in (_skewed_choice(rng, runs[:45]) for _ in range(700))
    ]
    return rows + rng.choices(rows, k=30)
