"""Reports on allocation caps, utilization and redistribution of unused allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.logic import all_not_null
from stockcast.functions.measures import cap_at, floor_at_zero
from stockcast.operators.cells import max_per_cell
from stockcast.operators.groups import GroupOps, apply_by_group
from stockcast.schemas import CELL, LEDGER_MEASURES, PRODUCT_MONTH, RETAILER_MONTH


def apply_allocations(predictions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each stored prediction's reserved quantity under current allocations and flag those that hit the cap."""
    floored = floor_at_zero(F.col("prediction").cast("double"))
    allocation = F.col("max_allocation")
    return predictions.join(
        max_per_cell(ledger, "max_allocation"), CELL, "left"
    ).select(
        "id",
        *CELL,
        "max_allocation",
        cap_at(floored, allocation).alias("reserved"),
        (floored >= allocation).eqNullSafe(True).alias("capped"),
    )


def compute_allocation_utilization(ledger: DataFrame) -> DataFrame:
    """Compare requests and consumption with allocations per retailer-month, using cells with no null measures."""
    allocated, requested, consumed = map(F.col, LEDGER_MEASURES)
    cells = max_per_cell(ledger, *LEDGER_MEASURES).filter(
        all_not_null(LEDGER_MEASURES) & (allocated >= 0)
    )
    return cells.groupBy(*RETAILER_MONTH).agg(
        F.count("*").alias("n_cells"),
        F.count_if(requested > allocated).alias("n_over_requested"),
        F.sum(allocated).alias("allocated"),
        F.sum(requested).alias("requested"),
        F.sum(consumed).alias("consumed"),
        F.sum(floor_at_zero(requested - allocated)).alias("unmet"),
        F.sum(floor_at_zero(allocated - consumed)).alias("unused"),
        F.try_divide(F.sum(consumed), F.sum(allocated)).alias("utilisation"),
    )


def redistribute_unused_allocation(ledger: DataFrame) -> DataFrame:
    """Redistribute each product-month's unused allocation to cells with a shortfall, using max-min fairness.

    Iterative equal sharing (water-filling) converges to one level up to which every shortfall is met.
    With shortfalls sorted ascending, each cell gives a candidate level: meet all earlier shortfalls in full and
    split the remainder equally. The true level is the largest candidate, so one sorted pass replaces the iteration.
    """
    allocated = F.col("max_allocation")
    requested = F.col("inventory_requested")
    shortfall = floor_at_zero(requested - allocated)
    surplus = floor_at_zero(allocated - requested)

    def allocate_surplus(cells: DataFrame, group_ops: GroupOps) -> DataFrame:
        cumulative = group_ops.scan(
            cells, [shortfall], sums={"place": F.lit(1), "short_so_far": shortfall}
        )
        pooled = group_ops.totals(cumulative, pool=F.sum(surplus), n_cells=F.count("*"))
        candidate_level = (F.col("pool") - (F.col("short_so_far") - shortfall)) / (
            F.col("n_cells") - F.col("place") + 1
        )
        granted = F.least(requested, allocated + F.col("level"))
        return group_ops.totals(pooled, level=F.max(candidate_level)).select(
            *CELL, allocated, requested, granted.alias("granted")
        )

    cells = max_per_cell(ledger, "max_allocation", "inventory_requested")
    return apply_by_group(
        cells.filter((allocated >= 0) & (requested >= 0)),
        PRODUCT_MONTH,
        allocate_surplus,
        sized_by=ledger,
    )
