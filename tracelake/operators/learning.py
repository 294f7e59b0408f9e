"""Learned reports with Spark ML: a thumbs-down predictor and question topics.

Both are Spark ML pipelines trained and applied as distributed DataFrame stages; the
fitted models are saved with their training time and test metrics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, StopWordsRemover, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake import schemas
from tracelake.functions.columns import attr, to_long_or_zero
from tracelake.functions.text import WORD_PATTERN, normalise_question, request_to_query
from tracelake.operators.evaluation import human_verdicts
from tracelake.operators.relational import latest_spans
from tracelake.operators.reports import sample_hash
from tracelake.operators.traces import traces_with_root
from tracelake.session import cut_lineage

TEST_FRACTION = 0.2


def trace_features(spans: DataFrame) -> DataFrame:
    """Per trace with a root: latency, size, errors, model usage and categorical context."""
    t = traces_with_root(spans)
    usage = (
        latest_spans(spans, ["attributes"])
        .groupBy("trace_id")
        .agg(
            F.count_if(attr(schemas.SPAN_TYPE) == "LLM").alias("llm_calls"),
            F.count_if(attr(schemas.SPAN_TYPE) == "TOOL").alias("tool_calls"),
            F.sum(to_long_or_zero(attr(schemas.TOKENS_OUTPUT))).alias("tokens_out"),
            F.max(
                (attr(schemas.SPAN_TYPE) == "RETRIEVER")
                & F.coalesce(attr(schemas.SPAN_OUTPUTS).contains('"fallback"'), F.lit(False))
            ).cast("double").alias("fallback"),
        )
    )
    f = t.join(usage, "trace_id", "left")
    return f.select(
        "trace_id",
        F.coalesce("root_name", F.lit("?")).alias("root_name"),
        F.coalesce("state", F.lit("?")).alias("state"),
        F.coalesce("agent_version", F.lit("?")).alias("agent_version"),
        F.log1p(F.greatest(F.coalesce("duration_ms", F.lit(0.0)), F.lit(0.0))).alias("log_ms"),
        F.log1p(F.col("span_count").cast("double")).alias("log_spans"),
        F.col("error_span_count").cast("double").alias("errors"),
        F.coalesce(F.col("llm_calls"), F.lit(0)).cast("double").alias("llm_calls"),
        F.coalesce(F.col("tool_calls"), F.lit(0)).cast("double").alias("tool_calls"),
        F.log1p(F.coalesce(F.col("tokens_out"), F.lit(0)).cast("double")).alias("log_tokens_out"),
        F.coalesce(F.col("fallback"), F.lit(0.0)).alias("fallback"),
        F.col("response").isNull().cast("double").alias("no_response"),
        F.log1p(F.coalesce(F.length("response"), F.lit(0)).cast("double")).alias("log_response_len"),
        F.coalesce(F.lower(F.col("response")).contains("do not know"), F.lit(False)).cast("double").alias("abstains"),
    )


NUMERIC = ["log_ms", "errors", "llm_calls", "no_response", "log_response_len"]
CATEGORICAL = ["state", "agent_version"]


def feedback_predictor(
    spark: SparkSession, spans: DataFrame, annotations: DataFrame, model_path: str
) -> DataFrame:
    """Predict the probability of thumbs up for every trace with a root.

    Labelled traces with sample hash below 0.2 are held out for testing. The fitted
    pipeline is saved at ``model_path`` with its training time and the test log loss
    and AUC (``model_path + '_metrics'``). Returns trace_id, p_up, split.
    """
    feats = trace_features(spans)
    labels = human_verdicts(annotations).select("trace_id", F.col("value").cast("double").alias("label"))
    data = feats.join(labels, "trace_id", "left").withColumn("h", sample_hash(F.col("trace_id")))
    split = (
        F.when(F.col("label").isNull(), F.lit("unlabelled"))
        .when(F.col("h") < TEST_FRACTION, F.lit("test"))
        .otherwise(F.lit("train"))
    )
    data = cut_lineage(data.withColumn("split", split))  # every step below reads it; the spans are read once
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_v" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0, maxIter=100)
    pipeline = Pipeline(stages=[*indexers, encoder, assembler, lr])
    train = data.where(F.col("split") == "train")
    model = pipeline.fit(train)
    scored = model.transform(data).withColumn("p_up", vector_to_array("probability")[1])
    test = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    eps = 1e-12
    p = F.least(F.greatest(F.col("p_up"), F.lit(eps)), F.lit(1 - eps))
    logloss = test.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]
    model.write().overwrite().save(model_path)
    spark.createDataFrame(
        [(dt.datetime.now(dt.timezone.utc), float(auc), float(logloss or 0.0))],
        "trained_at timestamp, test_auc double, test_log_loss double",
    ).write.mode("overwrite").parquet(model_path + "_metrics")
    return scored.select("trace_id", "p_up", "split")


def question_topic_clusters(
    spark: SparkSession, questions: DataFrame, spans: DataFrame, k: int = 8, seed: int = 7
) -> DataFrame:
    """Cluster distinct normalised questions into ``k`` topics (TF-IDF + k-means) and
    report per topic its size, top words, agent calls and their error share."""
    from tracelake.operators.rag import distinct_questions

    q = distinct_questions(questions).select("question_id", normalise_question("question").alias("q")).where(
        F.col("q").isNotNull() & (F.col("q") != "")
    )
    items = q.groupBy("q").agg(F.count(F.lit(1)).alias("asks")).withColumn(
        "words", F.regexp_extract_all("q", F.lit(WORD_PATTERN), 0)
    )
    pipeline = Pipeline(
        stages=[
            StopWordsRemover(inputCol="words", outputCol="terms"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 14),
            IDF(inputCol="tf", outputCol="features"),
            KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(items)
    topics = model.transform(items).select("q", "asks", "topic", "terms")
    top_words = (
        topics.select("topic", F.explode("terms").alias("w"), "asks")
        .groupBy("topic", "w")
        .agg(F.sum("asks").alias("n"))
        .groupBy("topic")
        .agg(F.slice(F.transform(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "w"))), lambda x: x["w"]), 1, 5).alias("top_words"))
    )
    calls = traces_with_root(spans).select(
        normalise_question(request_to_query("request")).alias("q"), (F.col("state") == "ERROR").alias("_err")
    )
    per_topic_calls = calls.join(topics.select("q", "topic"), "q").groupBy("topic").agg(
        F.count(F.lit(1)).alias("calls"), F.avg(F.col("_err").cast("double")).alias("error_rate")
    )
    sizes = topics.groupBy("topic").agg(F.count(F.lit(1)).alias("questions"), F.sum("asks").alias("asks"))
    return (
        sizes.join(top_words, "topic", "left")
        .join(per_topic_calls, "topic", "left")
        .select(
            F.col("topic").cast("int").alias("topic"),
            "questions",
            F.col("asks").cast("bigint").alias("asks"),
            "top_words",
            F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
            "error_rate",
        )
    )
