"""Zone enrichment for reports, using match counts as weights to limit join fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.operators.lookup import Lookup
from curbstone.plans.trips.layers import LOCATION_COLUMN_BY_ROLE
from curbstone.sources.tables import GOLDEN_ZONES, ZONE_CROSSWALK


class CountedZones:
    """Resolves locations like the enriched layer, but to distinct names with a match count.

    Sums weighted by those counts equal sums over the enriched layer, even with duplicate lookup
    rows. When no names are requested for a role, the lookup holds only the few locations with
    multiple matches.
    """

    def __init__(self, crosswalk: DataFrame, golden: DataFrame):
        self._mappings = crosswalk.where(
            F.col("active_flag") & F.isnotnull("location_id")
        )
        current = golden.where("current_flag")
        self._records = current.withColumnRenamed("canonical_zone_name", "zone")
        self._lookups: dict[tuple[str, ...], Lookup] = {}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "CountedZones":
        """Create an instance from the crosswalk and golden zone tables in `data_dir`."""
        return cls(
            ZONE_CROSSWALK.read(spark, data_dir), GOLDEN_ZONES.read(spark, data_dir)
        )

    def join(
        self,
        df: DataFrame,
        role: str,
        names: Sequence[str],
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``<role>_matches`` and, for each of `names` (zone, borough), ``<role>_<name>``."""
        names, join_key = tuple(names), LOCATION_COLUMN_BY_ROLE[role]
        if names not in self._lookups:
            self._lookups[names] = self._count_matches(names)
        lookup = self._lookups[names].select(
            F.col("location_id").alias(join_key),
            *(F.col(name).alias(f"{role}_{name}") for name in (*names, "matches")),
        )
        return lookup.join_to(df, [join_key], keys_from=keys_from).fillna(
            {f"{role}_matches": 1}
        )

    def join_both(
        self, df: DataFrame, names: Sequence[str], keys_from: DataFrame
    ) -> DataFrame:
        """Join pickup and dropoff zones and add ``copies``, the equivalent enriched row count."""
        for role in LOCATION_COLUMN_BY_ROLE:
            df = self.join(df, role, names, keys_from)
        return df.withColumn(
            "copies", F.col("pickup_matches") * F.col("dropoff_matches")
        )

    def _count_matches(self, names: Sequence[str]) -> Lookup:
        matches = (
            Lookup.computed(self._records.groupBy("golden_zone_id", *names).count())
            .join_to(self._mappings, ["golden_zone_id"])
            .groupBy("location_id", *names)
            .agg(F.sum(F.coalesce("count", F.lit(1))).alias("matches"))
        )
        return Lookup.computed(
            matches if names else matches.where(F.col("matches") > 1)
        )
