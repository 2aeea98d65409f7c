"""Shapley contributions for linear models: weight * (feature value - background mean)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.columns import PREDICTORS
from lintel.functions.basics import typed_literal, explode_records, total
from lintel.models.preprocessing import join_slot_weights
from lintel.models.price import LinearTermModel
from lintel.models.property_type import TypeModel
from lintel.operators.features import indicator_name, with_interactions
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.tables import create_local_dataframe

TERM_BYTES_PER_BLOCK = 2**20


def linear_contributions(
    model: LinearTermModel, background_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Return (id, feature, contribution) for every model term.

    A listing's contributions sum to its predicted price minus the mean background prediction.
    The output has one row per listing and term, so use it only to inspect selected listings.
    """
    numeric_contributions, indicators_df = _build_centred_terms(model, background_df)
    numeric_records = explode_records(
        {"feature": F.lit(name), "contribution": value}
        for name, value in numeric_contributions.items()
    )
    locations_df = df.select(
        "id",
        explode_records(
            {"place": F.lit(location), "own": indicator_name(location)}
            for location in model.places
        ),
    )
    # There are only two location columns, so salt the join key by hashing their terms into blocks.
    n_blocks = 1 + model.indicator_bytes // TERM_BYTES_PER_BLOCK
    locations_df = locations_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    join_keys = {
        "place": F.substring_index("feature", "_", 1),
        "block": F.pmod(F.hash("feature"), F.lit(n_blocks)),
    }
    is_active = (F.col("feature") == F.col("own")).cast("double")
    location_contributions_df = locations_df.join(
        broadcast_if_small(indicators_df.withColumns(join_keys), model.indicator_bytes),
        list(join_keys),
    ).select("id", "feature", F.col("weight") * (is_active - F.col("usual")))
    return (
        with_interactions(df)
        .select("id", numeric_records)
        .union(location_contributions_df)
    )


def mean_linear_contributions(
    model: LinearTermModel, background_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Return each term's mean absolute contribution over `df` as `shap_mean`.

    A location indicator is binary, so its mean can be derived from the location's frequency,
    which avoids a cross join of rows and terms.
    """
    numeric_contributions, indicators_df = _build_centred_terms(model, background_df)
    mean_exprs = [F.avg(F.abs(value)) for value in numeric_contributions.values()]
    n_rows, *means = with_interactions(df).agg(F.count("*"), *mean_exprs).first()
    freq = F.col("share")
    background_freq = F.col("usual")
    location_means_df = _with_term_frequency(
        indicators_df, model, df, n_rows, "share"
    ).select(
        "feature",
        (
            F.abs("weight")
            * (freq * (1 - background_freq) + (1 - freq) * background_freq)
        ).alias("shap_mean"),
    )
    return location_means_df.union(
        create_local_dataframe(
            df.sparkSession,
            zip(numeric_contributions, means, strict=True),
            location_means_df.schema.toDDL(),
        )
    )


def class_score_contributions(
    model: TypeModel, background_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Return (id, label, predictor, contribution, base_value, prediction) for a logistic model's class scores."""
    preprocessor = model.preprocessor
    class_index = F.col("index")
    dense_weights, sparse_weights = np.hsplit(
        np.array(model.predictor.weights), [1 + len(preprocessor.scales)]
    )
    weights = typed_literal(dense_weights.tolist(), "array<array<double>>")[class_index]

    def compute_terms(listings_df: DataFrame) -> DataFrame:
        joined_df, slot_weights = join_slot_weights(
            preprocessor.encode(listings_df), sparse_weights
        )
        terms = dict.fromkeys(PREDICTORS, F.lit(0.0))
        terms |= {
            scale.feature: weights[i + 1] * F.col("numbers")[i]
            for i, scale in enumerate(preprocessor.scales)
        }
        terms |= {
            location: slot_weights[i][class_index]
            for i, location in enumerate(preprocessor.places)
        }
        by_class_df = joined_df.drop("label").select(
            "*", F.posexplode(F.lit(model.labels)).alias("index", "label")
        )
        return by_class_df.select(
            "id", "index", "label", *[term.alias(name) for name, term in terms.items()]
        )

    mean_rows = sorted(
        compute_terms(background_df).groupBy("index").avg(*PREDICTORS).collect()
    )
    background_means = typed_literal(
        [row[1:] for row in mean_rows], "array<array<double>>"
    )[class_index]
    records = [
        {"predictor": F.lit(name), "contribution": F.col(name) - background_means[i]}
        for i, name in enumerate(PREDICTORS)
    ]
    return compute_terms(df).select(
        "id",
        "label",
        explode_records(records),
        (weights[0] + total(background_means[i] for i in range(len(PREDICTORS)))).alias(
            "base_value"
        ),
        (weights[0] + total(map(F.col, PREDICTORS))).alias("prediction"),
    )


def _build_centred_terms(
    model: LinearTermModel, background_df: DataFrame
) -> tuple[dict[str, Column], DataFrame]:
    """Return each numeric feature's contribution, and the location terms with their background frequency as `usual`."""
    mean_exprs = [F.avg(scale.apply()) for scale in model.weights]
    n_rows, *means = (
        with_interactions(background_df).agg(F.count("*"), *mean_exprs).first()
    )
    if n_rows == 0:
        raise ValueError("Explanations need background rows")
    numeric_contributions = {
        scale.feature: weight * (scale.apply() - mean)
        for (scale, weight), mean in zip(model.weights.items(), means, strict=True)
    }
    return numeric_contributions, _with_term_frequency(
        model.indicators, model, background_df, n_rows, "usual"
    )


def _with_term_frequency(
    terms_df: DataFrame,
    model: LinearTermModel,
    df: DataFrame,
    n_rows: int,
    output_col: str,
) -> DataFrame:
    indicator_names = F.array(
        *[indicator_name(location) for location in model.places]
    ).cast("array<string>")
    frequencies_df = (
        df.select(F.explode(indicator_names).alias("feature"))
        .groupBy("feature")
        .agg((F.count("*") / n_rows).alias(output_col))
    )
    return terms_df.join(frequencies_df, "feature", "left").fillna({output_col: 0.0})
