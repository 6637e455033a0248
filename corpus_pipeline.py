"""From crawled documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and works on all that the one before
kept; ``root`` is the folder of stored tables.  All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.decontaminate import remove_benchmark_passages
from cadenza.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from cadenza.llm.line_dedup import remove_repeated_lines
from cadenza.llm.near_duplicates import drop_near_duplicates
from cadenza.llm.packing import pack_documents
from cadenza.llm.queries import default_tokenizer
from cadenza.llm.storage import Scratch

#: Texts with a smaller share of familiar words are in a language that wasn't learnt.  Texts in a learnt one
#: have about 0.9 and more, or 0.2 where only some forty labelled texts could be learnt from.
LEAST_FAMILIAR = 0.1


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id and text, and all other columns in one, so that no operator's column can clash with them."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text")).alias("others"))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from what an operator made of the packed rows, with n_chars counted anew."""
    def column(name: str) -> Column:
        if name == "text":
            return F.col("text")
        if name == "n_chars":
            return F.length("text").cast(docs.schema[name].dataType).alias(name)
        return F.col("others").getField(name).alias(name)

    return found.select(*(column(name) for name in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any letter, and those in none of the languages that labelled ones have.

    Where no document has a label there is no language to learn, and all with letters stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(_packed(docs), model)
    return _unpacked(found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("familiar") >= LEAST_FAMILIAR)), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that repeat an earlier one; documents of nothing else go."""
    found = remove_repeated_lines(_packed(docs))
    return _unpacked(found.where("n_removed = 0 or text rlike '[^ \\\\t-\\\\r]'"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return _unpacked(remove_benchmark_passages(_packed(docs), spark.read.parquet(f"{root}/benchmark.parquet")), docs)


def pack_training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place what is left in sequences of 1024 tokens, with the token ids of each piece."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("sequence packing", pack_training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the documents below ``root``, each one's result stored until the next has its own."""
    scratch, docs = Scratch(spark), spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        before, docs = docs, scratch.store(stage(spark, docs, root), name.replace(" ", "-"))
        scratch.drop(before)
    return docs
