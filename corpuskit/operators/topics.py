"""Topics of a text column, learned by latent Dirichlet allocation, and each row's mix of them."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .search import lower_words
from ..session import reliable_checkpoint

# The share of the texts that each iteration draws: 20 iterations see every text about ten times.
SHARE = 0.5


def topic_mix(texts: DataFrame, text_col: str = "txt", topics: int = 10, vocabulary: int = 20_000,
              iterations: int = 20, top_words: int = 8, common: float = 0.3, seed: int = 1) -> DataFrame:
    """``texts`` with its ``mix`` (the share of every topic), main ``topic`` and that topic's ``top_words``.

    The model knows the ``vocabulary`` most frequent words that are in at most the share ``common``
    of the texts. It learns from mini-batches, so a pass needs no more memory for a larger table. A
    text without a known word has no mix and no topic.
    """
    worded = texts.withColumn("_words", lower_words(F.col(text_col)))
    counter = CountVectorizer(inputCol="_words", outputCol="features", vocabSize=vocabulary, maxDF=common)
    words = counter.fit(worded.select("_words"))
    counted = reliable_checkpoint(words.transform(worded).drop("_words"))
    model = LDA(k=topics, maxIter=iterations, optimizer="online", subsamplingRate=SHARE, seed=seed).fit(counted.select("features"))
    # One row per topic: its highest-weighted words.
    described = [(r["topic"], [words.vocabulary[i] for i in r["termIndices"]])
                 for r in model.describeTopics(top_words).collect()]
    named = texts.sparkSession.createDataFrame(described, "_topic int, top_words array<string>")
    mix = vector_to_array("topicDistribution")
    mixed = model.transform(counted).withColumn("mix", F.when(F.aggregate(mix, F.lit(0.0), lambda a, x: a + x) > 0, mix))
    main = (F.array_position("mix", F.array_max("mix")) - 1).cast("int")
    mixed = mixed.drop("features", "topicDistribution").withColumn("topic", main)
    return mixed.join(F.broadcast(named), F.col("topic") == F.col("_topic"), "left").drop("_topic")
