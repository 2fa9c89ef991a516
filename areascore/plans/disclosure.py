"""Disclosure audit for properties whose observed condition is inferable from published counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, expr, lit, sort_array

from areascore import datasets
from areascore.frames import union_by_name
from areascore.functions.conditions import class_to_label
from areascore.operators.joins import lookup_join
from areascore.operators.spatial import ShapeIndex
from areascore.plans.run import Run
from areascore.sources.storage import materialize, materialize_and_count


def find_disclosure_risks(members: DataFrame) -> DataFrame:
    """Return at-risk areas as area, n, reason and exposed (a property ID, or null for all).

    Properties are first grouped by the set of areas that contain them. If an area has exactly one
    more property than an area nested in it, the XOR of their property IDs is that property's ID.
    """
    groups = (
        members.groupBy("propid", "worth")
        .agg(sort_array(collect_list("area")).alias("areas"))
        .groupBy("areas")
        .agg(
            expr("count(*) AS n"),
            expr("bit_xor(propid) AS ids"),
            expr("bit_or(1 << zeroifnull(worth)) AS labels"),
        )
    )
    exploded = materialize(groups, "pools").withColumn("area", explode("areas"))
    aggs = [expr("sum(n) AS n"), expr("bit_xor(ids) AS ids")]
    areas = exploded.groupBy("area").agg(
        *aggs, expr("bit_count(bit_or(labels)) = 1 AS uniform")
    )
    overlaps = (
        exploded.withColumn("outer", explode("areas"))
        .where("area.layer_no != outer.layer_no")
        .groupBy("area", "outer")
        .agg(*aggs)
    )
    contained = overlaps.join(areas, ["area", "n"], "left_semi")
    candidates = contained.selectExpr(
        "outer AS area", "n + 1 AS n", "ids AS inner_ids"
    ).distinct()
    uniform_risks = areas.where("uniform").selectExpr(
        "area", "n", "if(n = 1, 'alone', 'uniform') AS reason"
    )
    differencing_risks = (
        areas.where("NOT uniform")
        .join(candidates, ["area", "n"])
        .selectExpr("area", "n", "'difference' AS reason", "ids ^ inner_ids AS exposed")
    )
    return union_by_name([uniform_risks, differencing_risks])


def disclosure_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List properties whose observed condition can be inferred from tract, ZIP and grid counts.

    A property is exposed if it is the only one in an area ("alone"), if all labels in the area are
    the same ("uniform"), or if differencing two areas isolates it ("difference"). The findings
    identify individual properties, so they are written separately from the scores.
    """
    run = Run(spark, input_dir, output_dir)
    layers = datasets.load_published_layers(run.inputs)
    matches = ShapeIndex.build(*layers.values()).matches(
        datasets.load_rated_properties(run.inputs),
        borders=False,
        density=run.inputs.points(),
    )
    members = materialize(
        matches.selectExpr(
            "propid", "worth", "unlabelled", "struct(layer_no, area_id) AS area"
        ),
        "members",
    )
    at_risk_areas, area_count = materialize_and_count(
        find_disclosure_risks(members), "revealing"
    )
    observed = members.where("NOT unlabelled AND worth > 0")
    findings = (
        lookup_join(observed, at_risk_areas, "area", area_count)
        .where("exposed IS NULL OR exposed = propid")
        .select(
            lit(list(layers))[col("area.layer_no")].alias("layer"),
            "area.area_id",
            "propid",
            class_to_label("(worth - 1)").alias("condition_cat"),
            "n",
            "reason",
        )
    )
    return run.write("confidential/disclosures", findings)
