"""Reconcile source updates and deletes, which watermark-based incremental loads cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.facts import reconcile_grains, to_facts
from starload.operators.joins import lookup, union_all
from starload.operators.silver import to_silver
from starload.plans.dimensions import add_missing_members
from starload.schema import DATE
from starload.scratch import materialize
from starload.sources.warehouse import Warehouse


def apply_corrections(
    warehouse: Warehouse, sales: DataFrame, since: str, watermark: str
) -> DataFrame:
    """Reconcile the fact table with the source totals per grain, for date ids from ``since`` through ``watermark``.

    Grains that differ are replaced by the source total, and grains missing from the source are deleted, even if the
    entire day is missing. ``since`` must therefore be the first date not yet archived from the source. Missing members
    are inserted, but stored names are never updated, because gold may be newer than these rows. The job is idempotent.

    Returns the full stored fact table, with ``outcome`` set to ``corrected``, ``inserted`` or ``kept``.
    """
    in_period = F.col(DATE.id).between(since, watermark)
    silver = to_silver(sales.filter(in_period))
    dimensions = add_missing_members(warehouse, silver)
    date_keys = materialize(dimensions[DATE].filter(in_period).select(DATE.key))

    def reconcile(stored: DataFrame) -> DataFrame:
        period_facts, other_facts = (
            lookup(stored, date_keys, [DATE.key], how)
            for how in ("left_semi", "left_anti")
        )
        return union_all(
            [reconcile_grains(period_facts, to_facts(silver, dimensions)), other_facts]
        )

    return warehouse.fact.revise(date_keys, reconcile).fillna({"outcome": "kept"})
