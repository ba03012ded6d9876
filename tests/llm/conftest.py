"""Rows for the corpus tests, all made up here."""

from __future__ import annotations

import random

import pytest


@pytest.fixture()
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def frame(spark):
    """A documents table of (doc_id, text) pairs, spread over a few partitions."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    return make
