"""How well do vectors predict a label of rows whose owners the model has never seen?"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpool.runtime import cut_lineage

PENALTY = 0.001


def _judged(rows: DataFrame, fold: int) -> DataFrame:
    """``(label, p, base, hit)`` of the fold's rows, by a model of all other rows; nulls if those lack the label."""
    train, test = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    # One row for each label; labels are few, as each needs coefficients of its own in the model.
    known = cut_lineage(train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).select(
        "label", share.alias("base"), (F.row_number().over(Window.orderBy("label")) - 1).cast("double").alias("class")))
    test = test.join(F.broadcast(known), "label", "left")
    if known.count() < 2:
        sure = F.when(F.col("class").isNotNull(), F.lit(1.0))
        return test.select("label", sure.alias("p"), "base", sure.isNotNull().alias("hit"))
    # MLlib halves the sum of squares that it adds to the mean loss.
    fitter = LogisticRegression(featuresCol="x", labelCol="class", family="multinomial", regParam=2 * PENALTY,
                                standardization=False, tol=1e-9, maxIter=1000)
    model = fitter.fit(train.join(F.broadcast(known), "label"))
    chances = model.transform(test).withColumn("all", vector_to_array("probability"))
    own = F.get("all", F.col("class").cast("int"))
    return chances.select("label", own.alias("p"), "base", F.coalesce(own == F.array_max("all"), F.lit(False)).alias("hit"))


def predict_labels(vectors: DataFrame, label: str, owner: str, vec: str = "vec", folds: int = 5) -> DataFrame:
    """``(label, n_ads, hits, log_loss, base_loss)`` of rows with a whole-number owner.

    All rows of an owner lie in one fold, and a softmax classifier fitted on the
    other folds judges them. ``base_loss`` is the loss of guessing by the labels'
    shares there. Rows without a label are left out. Rows whose label the other
    folds lack count as misses and stay out of both means.
    """
    rows = cut_lineage(vectors.where(F.col(label).isNotNull()).select(
        F.col(label).alias("label"), F.pmod(F.col(owner), F.lit(folds)).alias("fold"), array_to_vector(vec).alias("x")))
    judged = reduce(DataFrame.unionByName, [_judged(rows, fold) for fold in range(folds)])
    return judged.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_ads"), F.count_if("hit").alias("hits"),
        F.avg(-F.log("p")).alias("log_loss"), F.avg(-F.log("base")).alias("base_loss")).withColumnRenamed("label", label)
