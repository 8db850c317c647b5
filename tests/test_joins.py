"""Anti-join of a batch against a stored key table."""

from __future__ import annotations

from fieldmill.operators.joins import drop_stored_keys

# Made-up keyed rows: a null key, a repeated batch key and keys on either side only.
STORED = [(1, "a"), (2, "a"), (3, "b"), (None, "b")]
BATCH = [(2, "a", 10), (2, "a", 11), (3, "a", 12), (4, "b", 13), (None, "b", 14), (5, None, 15)]


def test_drop_stored_keys_matches_set_difference(spark):
    stored = spark.createDataFrame(STORED, "k bigint, part string")
    batch = spark.createDataFrame(BATCH, "k bigint, part string, v int")
    got = sorted(r.v for r in drop_stored_keys(batch, stored, ["k", "part"]).collect())
    # SQL anti-join semantics: a null key part never matches, so such rows stay.
    known = {s for s in STORED if None not in s}
    want = sorted(v for k, p, v in BATCH if (k, p) not in known)
    assert got == want
