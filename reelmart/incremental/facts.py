"""Incrementally maintain the fact table as reviews, logs and purchases arrive.

The measures are sums over a join of reviews R, purchases P and logs L. The delta from adding
new rows r, p and l is therefore

    (r * (P + p) + R * p) * (L + l)  +  R * P * l

which counts each new triple exactly once. Every term has a factor from the new delivery, so the
joins only produce rows affected by that delivery.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.operators.joins import HotKeys
from reelmart.operators.lookup import filter_by_keys
from reelmart.operators.pairing import count_reviews
from reelmart.plans import facts
from reelmart.plans.cleaning import to_exported_lines, extract_logs, flag_reviews
from reelmart.session import run_concurrently
from reelmart.sources.scratch import materialize
from reelmart.sources.store import Store
from reelmart.sources.tables import BatchTable

_REVIEW_ID_SCHEMA = schemas.struct(id_review=schemas.STRING)
REVIEW_COUNTS_SCHEMA = schemas.struct(
    _REVIEW_ID_SCHEMA,
    cid=schemas.STRING,
    reviews=schemas.BIGINT,
    positive_reviews=schemas.BIGINT,
)
SESSION_COUNTS_SCHEMA = schemas.struct(
    _REVIEW_ID_SCHEMA, schemas.FACT_MEMBERS, logs=schemas.BIGINT
)
CUSTOMER_TOTALS_SCHEMA = schemas.struct(
    cid=schemas.STRING, lines=schemas.BIGINT, spend=schemas.DOUBLE
)


class IncrementalFacts:
    """A fact table keyed by dimension members, with narrow per-delivery aggregates of each feed.

    Later merges read the aggregates, so raw text and XML are parsed only once. Aggregates are
    stored sorted (reviews both by id and by customer) so a merge can skip unaffected data.
    """

    def __init__(self, store: Store, name: str = "facts_current"):
        self.table = store.keyed_table(name, schemas.FACTS_BY_MEMBER, facts.MEMBERS)
        self._spark = store.spark
        self._reviews = store.batch_table(
            f"{name}_reviews", REVIEW_COUNTS_SCHEMA, "id_review"
        )
        self._reviews_by_cid = store.batch_table(
            f"{name}_reviews_by_cid", REVIEW_COUNTS_SCHEMA, "cid"
        )
        self._sessions = store.batch_table(
            f"{name}_sessions", SESSION_COUNTS_SCHEMA, "id_review"
        )
        self._customers = store.batch_table(
            f"{name}_customers", CUSTOMER_TOTALS_SCHEMA, "cid"
        )

    def merge(
        self, reviews: DataFrame, logs: DataFrame, purchases: DataFrame, label: str
    ) -> None:
        """Atomically merge one delivery of the three raw feeds. Idempotent per `label`.

        The fact upsert runs last and acts as the commit: aggregates only count as history once
        their label is recorded in the fact table.
        """
        committed_labels = self.table.labels()
        if label in committed_labels:
            return

        def write_review_counts() -> None:
            self._reviews.append(
                count_reviews(flag_reviews(reviews), "id_review", "cid"), label
            )
            self._reviews_by_cid.append(self._reviews.read([label]), label)

        run_concurrently(
            self._spark,
            write_review_counts,
            partial(
                self._sessions.append, facts.count_sessions(extract_logs(logs)), label
            ),
            partial(
                self._customers.append,
                facts.aggregate_customer_totals(to_exported_lines(purchases)),
                label,
            ),
        )
        self.table.merge(self._gain(committed_labels, [label]), label, facts.add_up)

    def _gain(self, old_labels: list[str], new_labels: list[str]) -> DataFrame:
        """Compute the fact delta from applying deliveries `new_labels` on top of `old_labels`."""
        tables = self._reviews, self._sessions, self._customers
        new_reviews, new_sessions, new_totals = (
            table.read(new_labels) for table in tables
        )
        if not old_labels:
            return facts.apply_weights(
                new_sessions, _compute_review_weights(new_reviews, new_totals)
            )

        def lookup_history(
            table: BatchTable, key: str, keys_df: DataFrame
        ) -> DataFrame:
            return materialize(filter_by_keys(table.read(old_labels), keys_df, key))

        buyer_reviews, session_reviews = run_concurrently(
            self._spark,
            partial(lookup_history, self._reviews_by_cid, "cid", new_totals),
            partial(lookup_history, self._reviews, "id_review", new_sessions),
        )
        old_totals, old_sessions = run_concurrently(
            self._spark,
            partial(
                lookup_history,
                self._customers,
                "cid",
                new_reviews.unionByName(session_reviews),
            ),
            partial(
                lookup_history,
                self._sessions,
                "id_review",
                new_reviews.unionByName(buyer_reviews),
            ),
        )
        weight_deltas = _compute_review_weights(
            new_reviews, old_totals.union(new_totals)
        ).union(_compute_review_weights(buyer_reviews, new_totals))
        return facts.add_up(
            facts.compute_session_measures(
                old_sessions.union(new_sessions), weight_deltas
            ).union(
                facts.compute_session_measures(
                    new_sessions, _compute_review_weights(session_reviews, old_totals)
                )
            )
        )


def _compute_review_weights(review_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Sum the per-delivery totals by customer, then apply `facts.compute_review_weights`."""
    customer_totals = totals.groupBy("cid").agg(
        F.sum("lines").alias("lines"), F.sum("spend").alias("spend")
    )
    return facts.compute_review_weights(
        review_counts, customer_totals, HotKeys.of(review_counts, "cid")
    )
