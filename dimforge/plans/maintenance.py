"""Country key changes and deletions on the loaded COUNTRY and CUSTOMER.

Requests apply one after the other, each judged against the tables as earlier
ones left them. Only the ids that requests name can change or stand in the way,
so these few are followed through all requests; the tables are then rewritten
once for all key changes and once for all deletions, and every rewrite switches
COUNTRY and CUSTOMER together (see :mod:`dimforge.sinks.versions`).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.contract import INT_MAX, INT_MIN
from dimforge.operators.referential import InvalidKeyMap, bounded_broadcast
from dimforge.plans.current import current_warehouse
from dimforge.plans.dimensions import COUNTRY, CUSTOMER, DELETE_REQUESTS, KEY_MAP
from dimforge.sinks.versions import read_current, switch_tables
from dimforge.sources.staging import read_source, staging_path


@dataclass
class CountryIds:
    """Ids named in requests: where each country is now, and who refers to it."""

    #: Present id to the id that the country was loaded with.
    origin: dict[int, int]
    #: Customers per loaded id.
    customers: dict[int, int]

    def change(self, changes: list[tuple[int, int | None]]) -> bool:
        """Apply one set of key changes in a single step, or refuse it whole.

        It is refused if it names an old id twice, has no new id or one that
        the key cannot hold, or would give two countries the same id.
        """
        new_ids = dict(changes)
        if len(new_ids) < len(changes) or any(n is None or not INT_MIN <= n <= INT_MAX for n in new_ids.values()):
            return False
        moved = {new_ids.get(i, i): loaded for i, loaded in self.origin.items()}
        if len(moved) < len(self.origin):
            return False
        self.origin = moved
        return True

    def delete(self, ids: Iterable[int]) -> bool:
        """Remove countries, or refuse if customers refer to any of them."""
        known = [i for i in ids if i in self.origin]
        if any(self.customers.get(self.origin[i]) for i in known):
            return False
        for i in known:
            del self.origin[i]
        return True


def in_order(requests: DataFrame) -> Iterable[tuple[int, list[tuple]]]:
    """Requests by number, each with its rows' other columns."""
    number, *others = requests.columns
    rows = sorted(requests.collect(), key=lambda r: r[number])
    return [(n, [tuple(r[c] for c in others) for r in own]) for n, own in groupby(rows, key=lambda r: r[number])]


def followed_ids(countries: DataFrame, customers: DataFrame, *requests: DataFrame) -> CountryIds:
    """State of the ids that the requests name: as many rows as those, at most."""
    named = None
    for table in requests:
        for column in table.columns[1:]:
            ids = table.select(F.expr(f"try_cast({column} as int)").alias("country_id"))
            named = ids if named is None else named.union(ids)
    named = named.where("country_id is not null").distinct()
    known = countries.join(named, "country_id", "left_semi").select("country_id")
    counts = customers.join(named, "country_id", "left_semi").groupBy("country_id").count()
    ids = [r["country_id"] for r in known.collect()]
    return CountryIds(dict(zip(ids, ids, strict=True)), {r["country_id"]: r["count"] for r in counts.collect()})


def with_new_ids(table: DataFrame, moves: DataFrame) -> DataFrame:
    """``table`` with ``country_id`` changed from ``country_id`` to ``new_id`` of ``moves``."""
    changed = table.join(moves, "country_id", "left").withColumn("country_id", F.coalesce("new_id", "country_id"))
    return changed.select(*table.columns)


def maintain_countries(spark: SparkSession, warehouse: str, key_changes: DataFrame, deletions: DataFrame) -> list[int]:
    """Apply key changes, then deletions; return the numbers of refused deletions.

    ``key_changes`` holds request number, old and new id; ``deletions`` request
    number and id, of which NULL ids are ignored. The requests are small tables
    that people write; they are read by the driver. Raises, with the tables as
    they were, if a change would leave two countries with one id.
    """
    countries, customers = (read_current(spark, warehouse, t) for t in (COUNTRY, CUSTOMER))
    state = followed_ids(countries, customers, key_changes, deletions)
    for _, changes in in_order(key_changes):
        state.change(changes)
    moves = [(loaded, now) for now, loaded in state.origin.items() if now != loaded]
    if moves:
        moved = bounded_broadcast(spark.createDataFrame(moves, "country_id int, new_id int"), len(moves))
        renumbered = with_new_ids(countries, moved)
        if renumbered.groupBy("country_id").count().where("count > 1").take(1):
            raise InvalidKeyMap("two countries would have the same id")
        switch_tables(spark, warehouse, {"COUNTRY": renumbered, "CUSTOMER": with_new_ids(customers, moved)})
    before = set(state.origin)
    refused = [n for n, ids in in_order(deletions) if not state.delete({i for i, in ids if i is not None})]
    gone = [(i,) for i in before - set(state.origin)]
    if gone:
        left = read_current(spark, warehouse, COUNTRY).join(
            bounded_broadcast(spark.createDataFrame(gone, "country_id int"), len(gone)), "country_id", "left_anti")
        switch_tables(spark, warehouse, {"COUNTRY": left})
    return refused


def country_maintenance_run(spark: SparkSession, folder: str) -> DataFrame:
    """COUNTRY after all requested key changes and deletions, with its customers."""
    warehouse = current_warehouse(spark, folder)
    maintain_countries(
        spark, warehouse,
        read_source(spark, staging_path(folder, KEY_MAP), ["request_id", "old_country_id", "new_country_id"]),
        read_source(spark, staging_path(folder, DELETE_REQUESTS), ["request_id", "country_id"]),
    )
    counts = read_current(spark, warehouse, CUSTOMER).groupBy("country_id").agg(F.count(F.lit(1)).alias("customers"))
    return read_current(spark, warehouse, COUNTRY).join(counts, "country_id", "left").withColumn(
        "customers", F.coalesce("customers", F.lit(0)).cast("bigint"))
