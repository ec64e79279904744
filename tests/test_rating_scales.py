"""Rating-scale classification on hand-worked option lists."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from learnlytics.operators.surveys import classify_rating_scales
from learnlytics.sources.lake import Tables

# questionid -> option labels in display order
OPTIONS = {
    1: ["1", "2", "3", "4", "5"],
    2: ["Agree", "Disagree"],
    3: ["Red", "Blue"],
    4: ["Strongly disagree", "Disagree", "Agree", "Strongly agree"],
    5: ["5", "4", "3", "2", "1"],
}


def test_scale_types_families_and_polarity(spark, tmp_path):
    pq.write_table(
        pa.table(
            {
                "questionid": pa.array(list(OPTIONS), pa.int64()),
                "simid": pa.array([1] * len(OPTIONS), pa.int64()),
                "orderid": pa.array(list(range(1, len(OPTIONS) + 1)), pa.int32()),
                "question": [f"Q{q}" for q in OPTIONS],
                "typeid": pa.array([2] * len(OPTIONS), pa.int32()),
            }
        ),
        tmp_path / "quiz_question.parquet",
    )
    rows = [(q, i + 1, label) for q, labels in OPTIONS.items() for i, label in enumerate(labels)]
    pq.write_table(
        pa.table(
            {
                "optionid": pa.array(range(1, len(rows) + 1), pa.int64()),
                "questionid": pa.array([r[0] for r in rows], pa.int64()),
                "orderid": pa.array([r[1] for r in rows], pa.int32()),
                "optiontext": [r[2] for r in rows],
                "value": pa.array([r[1] for r in rows], pa.int32()),
            }
        ),
        tmp_path / "quiz_option.parquet",
    )
    got = {r["questionid"]: (r["scale_type"], r["family"], r["polarity"]) for r in classify_rating_scales(Tables(spark, str(tmp_path))).collect()}
    assert got == {
        1: ("scale", "numeric", 1),
        2: ("scale", "agree", -1),
        3: ("not scale", None, 0),
        4: ("scale", "agree", 1),
        5: ("scale", "numeric", -1),
    }


def test_net_promoter_bands_and_score(spark):
    from pyspark.sql import functions as F

    from learnlytics.operators.surveys import _band, _nps_shape

    ratings = spark.createDataFrame([(r,) for r in (7, 6, 5, 4, 1)], "value int")
    banded = ratings.select(_band(F.col("value"), F.lit(7)).alias("answer"))
    counts = banded.groupBy("answer").agg(F.count(F.lit(1)).alias("n")).withColumn("simid", F.lit(1)).withColumn(
        "total", F.lit(5)
    )
    got = {r["answer"]: (r["n"], r["pct"], r["avg_nps_score"]) for r in _nps_shape(counts, ["simid"]).collect()}
    assert got == {"Promoter": (3, 60.0, 0.4), "Passive": (1, 20.0, 0.4), "Detractor": (1, 20.0, 0.4)}
    ten = spark.createDataFrame([(10,), (8,), (6,)], "value int").select(_band(F.col("value"), F.lit(10)).alias("b"))
    assert [r["b"] for r in ten.collect()] == ["Promoter", "Passive", "Detractor"]
    strict = {5: (("Promoter", 5, 5), ("Detractor", 1, 4))}
    own = ratings.select(_band(F.col("value"), F.lit(5), strict).alias("b"))
    assert [r["b"] for r in own.collect()] == [None, None, "Promoter", "Detractor", "Detractor"]
