"""Quality filter that rejects documents with high perplexity under a model of trusted text.

Some languages are harder to predict than others, so each has its own threshold, derived from a
quantile over held-out trusted texts. No other documents affect the threshold, so a text is
classified the same way regardless of how much low-quality data the corpus contains.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    expr,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

from ledgerloom.llm.corpus import text_key
from ledgerloom.llm.kneser_ney import compute_perplexities, train_language_model
from ledgerloom.operators.joins import broadcast_if_small, join_skewed
from ledgerloom.scratch import materialize

# Quantiles are computed from a histogram of all held-out texts, with perplexity bins 0.1% wide.
_BINS_PER_NAT = 1000


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids labelled ``quality`` 1, excluding any also labelled 0 or flagged ``toxic``."""
    is_trusted = expr("min(quality) = 1 AND coalesce(max(toxic), 0) = 0 AS trusted")
    return labels.groupBy("doc_id").agg(is_trusted).filter("trusted").select("doc_id")


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    trusted_quantile: float = 0.9,
    tolerance: float = 3.0,
    hold_out_one_in: int = 5,
    **model_options: int,
) -> DataFrame:
    """Classify each row of ``docs`` (``doc_id``, ``text``, ``lang``) as kept or rejected.

    ``trusted_ids`` lists the ``doc_id`` of high-quality documents. One in ``hold_out_one_in`` is
    held out and a Kneser-Ney model is trained on the rest. The split is by text hash so duplicates
    stay together; training texts score far lower perplexity than others. For ``model_options``, see
    ``train_language_model``. Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, the
    language's ``threshold``, ``kept``, ``judged`` and ``text_key``.

    For a language with n distinct held-out texts, the threshold is their ``trusted_quantile`` times
    ``tolerance`` times (1 + 1 / sqrt(n)). An extreme quantile would be dominated by a few very
    short texts.

    A null or wordless text has no perplexity and is rejected. Long texts are not truncated. A null
    ``lang`` is treated as its own language. A language without held-out trusted text has no
    threshold: its texts with words are kept, and ``judged`` is false. The threshold is inclusive.
    Duplicate rows are each classified, and a null id is never trusted. Empty input returns no rows;
    other columns are ignored.
    """
    if not (0 <= trusted_quantile <= 1 and tolerance > 0 and hold_out_one_in > 1):
        raise ValueError(
            "needs a quantile from 0 to 1, tolerance above 0, hold_out_one_in above 1"
        )
    ids_df = broadcast_if_small(materialize(trusted_ids.select("doc_id").distinct()))
    keyed_df = docs.select("doc_id", "lang", "text", text_key().alias("text_key"))
    is_held_out = pmod(xxhash64("text_key"), lit(hold_out_one_in)) == 0
    train_df = keyed_df.join(ids_df, "doc_id", "left_semi").filter(~is_held_out)
    model = train_language_model(train_df, **{"number_repeats": True, **model_options})
    scored_df = (
        compute_perplexities(keyed_df, model)
        .withColumn("perplexity", expr("if(n_words > 0, perplexity, NULL)"))
        .withColumn("cell", expr(f"ceil(ln(perplexity) * {_BINS_PER_NAT})"))
    )
    held_out_df = scored_df.filter(is_held_out).join(ids_df, "doc_id", "left_semi")
    thresholds_df = _find_threshold_bins(held_out_df, trusted_quantile, tolerance)
    return join_skewed(scored_df, thresholds_df, ["lang"], "left").selectExpr(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        f"exp(last_cell / {_BINS_PER_NAT}) AS threshold",
        "n_words > 0 AND coalesce(cell <= last_cell, true) AS kept",
        "n_words = 0 OR last_cell IS NOT NULL AS judged",
        "text_key",
    )


def _find_threshold_bins(
    held_out_df: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    """Return the histogram bin containing the threshold for each language with held-out texts."""
    lang_window = Window.partitionBy("lang")
    margin = ceil(log(tolerance * (1 + 1 / sqrt("texts"))) * _BINS_PER_NAT)
    return materialize(
        held_out_df.filter("cell IS NOT NULL")
        .groupBy("lang", "cell")
        .agg(count_distinct("text_key").alias("in_cell"))
        .withColumn("so_far", F.sum("in_cell").over(lang_window.orderBy("cell")))
        .withColumn("texts", F.sum("in_cell").over(lang_window))
        .filter(col("so_far") / col("texts") >= quantile)
        .groupBy("lang", "texts")
        .agg((F.min("cell") + margin).alias("last_cell"))
        .drop("texts")
    )
