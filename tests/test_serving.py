"""Tests for key-value store export, request serving and approximate search."""

import json
from dataclasses import dataclass, replace
from pathlib import Path

import pytest

from shoprec.models import retrieval
from shoprec.models.approximate import recommend_from_cells, recommend_in_two_steps
from shoprec.queries import deployed
from tests.support import sql, collect_sorted_tuples


@dataclass
class FakeRedisClient:
    """Fake Redis client that stores one file per key so that all workers share the same state."""

    folder: Path

    def ping(self):
        self.folder.stat()

    def pipeline(self, transaction):
        self.queued = {}
        return self

    def setex(self, key, ttl_seconds, value):
        self.queued[key] = {"ttl_seconds": ttl_seconds, "value": value}

    def execute(self):
        for key, entry in self.queued.items():
            self._file(key).write_text(
                json.dumps({**entry, "batch_size": len(self.queued)})
            )

    def mget(self, keys):
        files = map(self._file, keys)
        return [
            json.loads(file.read_text())["value"] if file.exists() else None
            for file in files
        ]

    def dbsize(self):
        return len(list(self.folder.iterdir()))

    def close(self):
        pass

    def _file(self, key):
        return self.folder / key.encode().hex()


def recommend_factor_top10(spark, data_dir):
    return retrieval.explode_recommendations(
        retrieval.recommend(deployed.factors(spark, data_dir), 10)
    )


@pytest.mark.parametrize(
    ("search", "load"),
    [
        (recommend_from_cells, deployed.factors),
        (recommend_in_two_steps, deployed.network),
    ],
)
def test_approximate_search_is_exact_on_small_catalog(spark, odd_shop, search, load):
    model = load(spark, odd_shop)
    small_model = replace(model, items=model.items.filter("item_idx < 12"))
    expected = collect_sorted_tuples(
        retrieval.explode_recommendations(retrieval.recommend(small_model, 10))
    )
    assert expected and collect_sorted_tuples(search(small_model, 10)) == expected
    assert (
        collect_sorted_tuples(
            search(replace(small_model, users=small_model.users.limit(0)), 10)
        )
        == []
    )
