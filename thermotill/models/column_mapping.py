"""Infer a column's field from its cell values, to map header names that have no alias yet."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotill.fields import FIELDS
from thermotill.functions import quoting
from thermotill.functions.cells import pattern
from thermotill.functions.picks import argmax_entry
from thermotill.ingest.aliases import Aliases, field_of
from thermotill.sources import landing
from thermotill.storage import scratch

# Feature hashing fixes the model size at 13 weights per bucket (3 MB), regardless of cardinality.
N_BUCKETS = 2**15

# Relative smoothing weight for values unseen in training, such as a new store's id. A fixed
# pseudocount would be negligible for a large training set.
UNSEEN_SHARE = 0.1


def fit_field_classifier(labelled_cells: DataFrame) -> NaiveBayesModel:
    """Fit a naive Bayes cell-to-field classifier on a table with the 13 fields as strings."""
    cells = labelled_cells.selectExpr(
        f"posexplode(array({', '.join(FIELDS)})) AS (label, cell)"
    )
    cell_counts = cells.filter("cell != ''").groupBy("label", "cell").count()
    # Add one empty cell per field so that fields without any values still get a class.
    placeholders = cell_counts.sparkSession.range(0, len(FIELDS), 1, 1).selectExpr(
        "int(id) AS label", "'' AS cell", "1L AS count"
    )
    training_df = scratch.checkpoint(cell_counts.unionByName(placeholders))
    cells_per_field = training_df.agg(F.sum("count")).first()[0] / len(FIELDS)
    smoothing = UNSEEN_SHARE * cells_per_field / N_BUCKETS
    return NaiveBayes(weightCol="count", smoothing=smoothing).fit(
        _with_features(training_df)
    )


def predict_fields(
    model: NaiveBayesModel, chunks: DataFrame, aliases: Aliases
) -> DataFrame:
    """Predict the maximum-likelihood field for each non-empty column of each file.

    The prediction ignores the header; `known_field` holds its alias mapping for comparison.
    """
    cell_counts = (
        landing.records(chunks)
        .selectExpr(
            "file_id",
            "header",
            "posexplode(slice(cells, 1, size(header))) AS (at, cell)",
        )
        .filter("cell != ''")
        .groupBy(
            "file_id",
            F.expr("at + 1 AS column_no"),
            F.expr("header[at] column_name"),
            "cell",
        )
        .count()
    )
    scored = model.transform(_with_features(cell_counts)).withColumn(
        "scores", vector_to_array("rawPrediction")
    )
    # Subtract the log prior from each cell's score. Integer sums don't depend on summation order.
    log_likelihoods = ", ".join(
        f"sum(count * bigint(1000 * (scores[{i}] - {quoting.double(log_prior)})))"
        for i, log_prior in enumerate(model.pi)
    )
    argmax = "int(array_position(likelihoods, array_max(likelihoods)))"
    return (
        scored.groupBy("file_id", "column_no", "column_name")
        .agg(
            F.expr("sum(count) AS n_cells"),
            F.expr(f"array({log_likelihoods}) AS likelihoods"),
        )
        .selectExpr(
            "* EXCEPT (likelihoods)",
            f"{field_of('column_name', aliases)} AS known_field",
            f"element_at(array({quoting.string_literals(FIELDS)}), {argmax}) AS predicted_field",
        )
    )


def find_alias_candidates(predictions: DataFrame) -> DataFrame:
    """Return each unmapped header name with the field most often predicted for its columns.

    `n_filling_a_gap` counts the agreeing columns whose file has no known column for that field. It
    is high for a renamed or misspelt column, and low for an extra one that merely looks similar.
    """
    has_field = F.expr("array_contains(known_fields, predicted_field)")
    votes = (
        predictions.withColumn(
            "known_fields",
            F.collect_set("known_field").over(Window.partitionBy("file_id")),
        )
        .filter("known_field IS NULL")
        .groupBy("column_name", "predicted_field")
        .agg(F.expr("count(*) AS n"), F.count_if(~has_field).alias("n_gaps"))
    )
    top_candidate = argmax_entry("struct(predicted_field, n_gaps)", "n").alias("best")
    return (
        votes.groupBy("column_name")
        .agg(F.expr("sum(n) AS n_columns"), top_candidate)
        .selectExpr(
            "column_name AS source_name",
            "best.key.predicted_field AS field_name",
            "n_columns",
            "best.score AS n_agreeing",
            "best.key.n_gaps AS n_filling_a_gap",
        )
    )


def _with_features(cells: DataFrame) -> DataFrame:
    """Add hashed features for each cell's text, pattern ('Aa Aa', '99.99') and word suffixes."""
    features = {
        "text": F.col("cell"),
        "pattern": pattern("cell"),
        "endings": F.regexp_replace("cell", r"\p{L}(?=\p{L}{2})", ""),
    }
    tokens = F.array(
        *(F.concat(F.lit(f"{name} "), column) for name, column in features.items())
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_BUCKETS
    )
    return hashing_tf.transform(cells.withColumn("tokens", tokens))
