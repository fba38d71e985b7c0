"""The typed purchase table, fed by deliveries that may send lines again."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from reelmart import schemas
from reelmart.functions.dates import wall_clock
from reelmart.plans.cleaning import cast_purchases
from reelmart.sources.scratch import materialize
from reelmart.sources.store import Store

LINE_COLUMNS = schemas.TYPED_PURCHASES.names
STORED_LINES_SCHEMA = schemas.struct(
    schemas.TYPED_PURCHASES, landed_at=schemas.TIMESTAMP
)

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


class PurchaseLines:
    """Stores each line as it first landed.

    A line is a resend if one equal in all eight columns landed earlier. Equal lines that landed
    together all stay, because an invoice may repeat a line. A stored line is never replaced, so
    a delivery is refused if it holds the original of a line whose resend is already stored.
    """

    def __init__(self, store: Store, name: str = "purchases_merged"):
        self.table = store.batch_table(name, STORED_LINES_SCHEMA)

    def merge(self, delivery: DataFrame, label: str | None = None) -> None:
        """Add the new lines of a raw delivery, all or none.

        Merging a delivery again adds nothing; under the same `label` it is not even read.
        """
        if label in self.table.labels():
            return
        lines = _with_digest(cast_purchases(delivery))
        # Resends are few. Once written, their size is known, and if they can be broadcast the
        # lines themselves are never shuffled.
        resent = materialize(self._resent_lines(lines))
        if not resent.filter("first_landed_at < stored_at").isEmpty():
            raise ValueError(
                "out of order: the delivery holds lines that landed before their stored copies"
            )
        fresh = lines.join(resent, _DIGEST_COLUMNS, "left").filter(
            "stored_at IS NULL AND landed_at = nvl(first_landed_at, landed_at)"
        )
        self.table.append(fresh, label)

    def _resent_lines(self, lines: DataFrame) -> DataFrame:
        """The digests of delivered lines that are stored already or landed at several times."""
        stored = _with_digest(self._stored_within_dates_of(lines))
        return (
            lines.unionByName(stored.withColumnRenamed("landed_at", "stored_at"), True)
            .groupBy(*_DIGEST_COLUMNS)
            .agg(
                expr("min(stored_at) AS stored_at"),
                expr("min(landed_at) AS first_landed_at"),
                expr("max(landed_at) AS last_landed_at"),
            )
            .filter("first_landed_at IS NOT NULL")
            .filter("first_landed_at < last_landed_at OR stored_at IS NOT NULL")
        )

    def _stored_within_dates_of(self, lines: DataFrame) -> DataFrame:
        """Equal lines have equal dates, so Parquet statistics can skip most of the history."""
        stored = self.table.read()
        if not self.table.labels():
            return stored
        span = lines.selectExpr(
            "STRING(min(invoice_date))", "STRING(max(invoice_date))"
        ).first()
        dated = col("invoice_date")
        in_span = dated.between(*map(wall_clock, span)) if span[0] else lit(False)
        return stored.filter(dated.isNull() | in_span)


def _with_digest(lines: DataFrame) -> DataFrame:
    """Add 128 bits that stand for the eight columns; a trillion lines clash once in 10^14 loads.

    The hash skips nulls, so which columns are null is hashed too.
    """
    content = ", ".join(f"{column}, {column} IS NULL" for column in LINE_COLUMNS)
    halves = [
        f"xxhash64({seed}, {content}) AS {half}"
        for seed, half in enumerate(_DIGEST_COLUMNS)
    ]
    return lines.selectExpr("*", *halves)
