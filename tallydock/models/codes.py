"""Suggest product codes for cards that are missing one.

Orders for a card without a code never reach the stock ledger. Their article texts provide candidates: a text
may mention a code, in any letter case and possibly alongside others in a bundle, or match a text that coded
cards use for exactly one code. A classifier trained on the coded cards learns the weight of each signal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.text import PRODUCT_CODE_PATTERN, trim_whitespace
from tallydock.models import classifier
from tallydock.operators.joins import join_lookup
from tallydock.operators.picking import first_per_key
from tallydock.sinks.outputs import write_report
from tallydock.sources.inputs import InputReader
from tallydock.sources.orders import get_latest_tasks
from tallydock.workspace import materialize, resolve_output_folder

FEATURES = {
    "named_first": "named_first / orders",
    "named_later": "named_later / orders",
    "shares_text": "shares_text / orders",
    "named_from_start": "first_named = first_ordered",
    "still_named": "last_named = last_ordered",
}

# Fraction of coded cards held out of training to evaluate the suggestions.
HOLDOUT_FRACTION = 0.2


def suggest_product_codes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return the most likely code and its probability for every card without a code.

    The code is null if the card's orders yield no candidates. ``reports/code_suggestions`` records how
    many suggestions were correct on the holdout cards.
    """
    inputs = InputReader(spark, data_dir)
    cards = _load_cards(inputs)
    candidates = materialize(_generate_candidates(inputs, cards), "code-candidates")
    training = candidates.where("role = 'training'").withColumn(
        "label", F.expr("int(candidate = code)")
    )
    scored = classifier.with_probability(
        candidates, classifier.fit(training, FEATURES), FEATURES, "confidence"
    )
    top_candidates = first_per_key(
        scored, ["nm_id"], [F.desc("confidence"), F.desc("named_first"), "candidate"]
    )
    suggestions = cards.join(
        top_candidates.select("nm_id", "candidate", "confidence", "supporting_orders"),
        "nm_id",
        "left",
    )

    holdout_metrics = suggestions.where("role = 'holdout'").agg(
        F.count("*").alias("holdout_cards"),
        F.count("candidate").alias("suggested"),
        F.expr("count_if(candidate = code) AS correct"),
    )
    write_report(
        holdout_metrics, resolve_output_folder(spark, out_dir), "code_suggestions"
    )
    return suggestions.where("role = 'uncoded'").selectExpr(
        "nm_id",
        "candidate AS suggested_code",
        "confidence",
        "coalesce(supporting_orders, 0) AS supporting_orders",
    )


def _load_cards(inputs: InputReader) -> DataFrame:
    """Load each card with its normalized ``code`` and its ``role``: uncoded, training or holdout."""
    code = F.nullif(F.lower(trim_whitespace("local_vendor_code")), F.lit(""))
    is_holdout = F.hash("nm_id") / 2**32 + 0.5 < HOLDOUT_FRACTION
    role = (
        F.when(code.isNull(), "uncoded")
        .when(is_holdout, "holdout")
        .otherwise("training")
    )
    return inputs.read("article").select(
        "nm_id", code.alias("code"), role.alias("role")
    )


def _generate_candidates(inputs: InputReader, cards: DataFrame) -> DataFrame:
    """Return one row per card and candidate code, with the number of orders supporting each signal."""
    texts = materialize(
        get_latest_tasks(
            inputs.read("order_responses"), ["nm_id", "article", "created_at"]
        )
        .where("nm_id IS NOT NULL AND vendor_code IS NOT NULL")
        .groupBy("nm_id", F.lower(trim_whitespace("vendor_code")).alias("text"))
        .agg(
            F.count("*").alias("uses"),
            F.min("created_at").alias("since"),
            F.max("created_at").alias("until"),
        )
        .join(cards, "nm_id"),
        "article-texts",
    )
    mentions = texts.selectExpr(
        "*",
        f"posexplode(regexp_extract_all(text, '{PRODUCT_CODE_PATTERN}', 0)) AS (mention, candidate)",
    )
    candidate_stats = (
        mentions.unionByName(_find_shared_text_codes(texts), allowMissingColumns=True)
        .groupBy("nm_id", "candidate")
        .agg(
            F.expr("sum(if(mention = 0, uses, 0)) AS named_first"),
            F.expr("sum(if(mention > 0, uses, 0)) AS named_later"),
            F.expr("sum(if(mention IS NULL, uses, 0)) AS shares_text"),
            F.expr("min(if(mention = 0, since, NULL)) AS first_named"),
            F.expr("max(if(mention = 0, until, NULL)) AS last_named"),
        )
        .withColumn(
            "supporting_orders", F.greatest("named_first", "named_later", "shares_text")
        )
    )
    card_totals = texts.groupBy(*cards.columns).agg(
        F.sum("uses").alias("orders"),
        F.min("since").alias("first_ordered"),
        F.max("until").alias("last_ordered"),
    )
    return join_lookup(candidate_stats, card_totals, ["nm_id"], "inner")


def _find_shared_text_codes(texts: DataFrame) -> DataFrame:
    """Return the card texts that other training cards use for exactly one code, with that code as ``candidate``.

    To avoid a pairwise join of cards, each text is aggregated to its minimum and maximum code and their
    counts, which is enough to exclude a card's own contribution.
    """
    code_counts = texts.where("role = 'training'").groupBy("text", "code").count()
    code_with_count = F.struct("code", "count")
    codes_by_text = (
        code_counts.groupBy("text")
        .agg(
            F.count("*").alias("codes"),
            F.array_distinct(
                F.array(F.min(code_with_count), F.max(code_with_count))
            ).alias("meanings"),
        )
        .where("codes <= 2")
    )
    leave_one_out_sql = "filter(meanings, meaning -> meaning.count > int(role = 'training' AND meaning.code = code))"
    return (
        join_lookup(texts, codes_by_text, ["text"], "inner")
        .withColumn("by_others", F.expr(leave_one_out_sql))
        .where("size(by_others) = 1")
        .selectExpr(*texts.columns, "by_others[0].code AS candidate")
    )
