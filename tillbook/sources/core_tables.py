"""Core table extensions: string width enforcement and merge-on-read corrections."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.widths import enforce_column_widths
from tillbook.operators.merges import corrected_sales
from tillbook.sources.layouts import Layout
from tillbook.sources.tables import Batch, Periods, Table


class CoreTable(Table):
    """A table that rejects appends with values exceeding the declared string column widths."""

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        super().append(enforce_column_widths(rows), batch)


class SalesTable(CoreTable):
    """The sales table, with corrections from the ``pending`` table merged on read.

    A corrections stream only has to append to ``pending`` and never rewrites sales. Pending
    corrections are merged permanently before any other write to their months, so they are never
    applied to rows that arrived later.
    """

    def __init__(self, spark: SparkSession, location: str, pending: Table):
        super().__init__(spark, location)
        self._pending = pending

    def read(self, periods: Periods = None) -> DataFrame:
        if not self._pending.periods():
            return super().read(periods)
        # Read corrections first: if they are merged concurrently, reapplying them is idempotent.
        corrections_df = self._pending.read()
        if periods is not None:
            corrections_df = corrections_df.filter(
                self._live().layout.period().isin(*periods)
            )
        return corrected_sales(super().read(periods), corrections_df)

    def periods(self) -> set[int]:
        pending_periods = self._pending.periods() and self.periods_of(
            self._pending.read()
        )
        return super().periods() | (pending_periods or set())

    def settle(self, months: Periods = None) -> None:
        """Merge pending corrections for the given months (default: all) into the stored rows."""

        def merge_corrections(corrections_df: DataFrame) -> None:
            apply_corrections = partial(corrected_sales, corrections=corrections_df)
            Table.rewrite(self, apply_corrections, self.periods_of(corrections_df))

        if self._pending.exists():
            self._pending.consume(merge_corrections, months)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        if self._pending.periods():
            self.settle(self._pending.periods_of(rows))
        super().append(rows, batch)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        periods: Periods = None,
        *args,
        **kwargs
    ) -> None:
        self.settle(periods if self._live().layout is Layout.MONTH else None)
        super().rewrite(transform, periods, *args, **kwargs)

    def compact(self, layout: Layout | None = None) -> None:
        self.settle()
        super().compact(layout)

    def overwrite(self, rows: DataFrame, layout: Layout = Layout.FLAT) -> None:
        self._pending.drop(if_present=True)
        super().overwrite(rows, layout)

    def drop(self, if_present: bool = False) -> None:
        self._pending.drop(if_present=True)
        super().drop(if_present)
