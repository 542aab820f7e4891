"""Pivotal dependent rounding (Deville and Tillé, 1998) as a tree reduction over built-in functions.

Each sampling unit has inclusion probability ``mass / size``. A pivotal step randomly transfers mass
between two units until one is rejected (zero mass) or selected (mass equal to its size). This
preserves each unit's expected mass and the pair's exact total. Each tree node applies the step to
its units in sequence and passes the remaining undecided unit to its parent, so no task has to hold
more than one node of a group at a time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pulseloom.llm.columns import bind
from pulseloom.sources.tables import union_all
from pulseloom.workspace import materialize

FAN_IN = 128


def _pivotal_step(state: Column, unit: Column, random_value: Column) -> Column:
    pivot = state["open"]
    total_mass = pivot["mass"] + unit["mass"]
    max_mass = least(pivot["size"], total_mass)
    min_mass = greatest(total_mass - unit["size"], lit(0.0))
    pivot_gains_mass = random_value * (max_mass - min_mass) < pivot["mass"] - min_mass

    def transfer_mass(pair: Column) -> Column:
        target, source = pair[0], pair[1]
        target_selected = struct(
            source.withField("mass", total_mass - target["size"]).alias("open"),
            concat(state["chosen"], array(target["key"])).alias("chosen"),
        )
        source_rejected = struct(
            target.withField("mass", total_mass).alias("open"),
            state["chosen"].alias("chosen"),
        )
        return when(total_mass >= target["size"], target_selected).otherwise(
            source_rejected
        )

    ordered_pair = when(pivot_gains_mass, array(pivot, unit)).otherwise(
        array(unit, pivot)
    )
    return bind(ordered_pair, transfer_mass)


def _reduce_level(units: DataFrame, fan_in: int, salt: Column) -> DataFrame:
    """Reduce each node to its selected keys (``chosen``) and its undecided unit (``open``)."""

    def draw_uniform(unit: Column) -> Column:
        return shiftrightunsigned(xxhash64(salt, unit["turn"]), 11) / float(1 << 53)

    def reduce_node(node_units: Column) -> Column:
        initial = struct(
            node_units[0].alias("open"),
            F.slice(node_units["key"], 1, 0).alias("chosen"),
        )
        rest = F.slice(node_units, 2, size(node_units))
        return aggregate(
            rest,
            initial,
            lambda acc, unit: _pivotal_step(acc, unit, draw_uniform(unit)),
        )

    hashed_units = units.withColumns(
        {"turn": xxhash64(salt, "key"), "peers": ceil(col("peers") / fan_in)}
    )
    nodes = hashed_units.groupBy("group", "peers", pmod("turn", "peers")).agg(
        sort_array(collect_list(struct("turn", "key", "size", "mass"))).alias(
            "entrants"
        )
    )
    node_units = col("entrants").cast(nodes.schema["entrants"].dataType.simpleString())
    return nodes.select("group", "peers", inline(array(bind(node_units, reduce_node))))


def pivotal_sample(units: DataFrame, seed: int = 0, fan_in: int = FAN_IN) -> DataFrame:
    """Draw a pivotal sample and return the ``key`` of each selected unit.

    ``units`` must have a unique ``key``, a ``group``, a ``size``, a ``mass`` between 0 and the
    size, and ``peers``, an upper bound on the number of units in the group. Each group's last
    undecided unit is rounded to 0 or its size, whichever is nearer, so the total selected size
    differs from the group's mass by at most half a unit. Random values are hashes of ``seed`` and
    the keys, so the sample is deterministic and independent of partitioning.
    """
    selected, max_peers = [], None
    while max_peers != 1:
        salt = lit(f"{seed}/{len(selected)}")
        nodes = materialize(_reduce_level(units, fan_in, salt), "duels")
        selected.append(nodes.select(explode("chosen").alias("key")))
        undecided = nodes.select("group", "peers", "open.key", "open.size", "open.mass")
        selected.append(
            undecided.filter("peers = 1 AND 2 * mass >= size").select("key")
        )
        units = undecided.filter("peers > 1")
        max_peers = nodes.agg(F.max("peers")).first()[0] or 1
    return union_all(selected)
