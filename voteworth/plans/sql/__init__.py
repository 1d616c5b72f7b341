"""Reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside this module is DuckDB SQL over views named
``reviews``, ``product_meta`` and ``product_changes``. The tests run it next
to the Spark query and compare the results.
"""

from __future__ import annotations

from importlib import resources


# Analyses whose results hold arrays or structs (token, image, feature and
# category lists).
NESTED_RESULTS = frozenset(
    {"land_reviews", "scan_reviews", "dedupe_reviews", "sample_reviews", "stream_ingest_reviews",
     "review_tokens", "tokenize", "land_products", "scan_products"}
)


def reference_sql(flat_only: bool = False) -> dict[str, str]:
    """Map of query name to its reference SQL text; ``flat_only`` leaves out
    results with nested columns, for comparers that expect flat rows."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        name = entry.name[:-4]
        if entry.name.endswith(".sql") and not (flat_only and name in NESTED_RESULTS):
            out[name] = entry.read_text()
    return out
