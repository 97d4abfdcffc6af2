"""From raw documents to token ids: a corpus pipeline of five stages.

Documents whose language can't be told go, one document of each group of near
copies stays, personal data is replaced, sources are interleaved to target
weights, and the texts are encoded.  Each stage takes ``(spark, docs, sf_dir)``,
works on all that the stage before it kept, and returns a DataFrame, which
``run`` writes to the shared folder and reads again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifstar.llm.bpe import encode
from tarifstar.llm.jobs import tokenizer_file
from tarifstar.llm.language import learn, reject_undetermined
from tarifstar.llm.mixing import mix
from tarifstar.llm.near_duplicates import near_duplicates
from tarifstar.llm.personal_data import learn_patterns, redact_personal_data
from tarifstar.sources.storage import materialize, new_run_dir, read_table

#: Jaccard similarity of five-word shingles from which documents are near copies.
NEAR_COPY_PERCENT = 80
#: Columns that order the documents from the mix on.
MIX_ORDER = ["mix_slot", "mix_place"]
#: Certainty below which a text counts as being in no known language.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language of the labelled ones; texts without letters go."""
    return reject_undetermined(docs, learn(docs), MIN_LANGUAGE_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least doc_id of each group of near copies; of rows that are equal in all columns, one.

    Rows that share a doc_id but not their text all stay, and so do rows without one.
    """
    kept = near_duplicates(docs, threshold_percent=NEAR_COPY_PERCENT).where("kept and doc_id is not null").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates()
    return chosen.unionByName(docs.where("doc_id is null"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_personal_data(docs, learn_patterns(docs)).withColumn("n_chars", F.length("text").cast("bigint"))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in the mix, sorted by it within and across the files that are written."""
    return mix(docs).orderBy(MIX_ORDER).select(*docs.columns, *MIX_ORDER)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to, with and in the order of the mix."""
    return encode(docs, tokenizer_file(), decode=True, carried=MIX_ORDER, order_by=MIX_ORDER)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("personal_data", replace_personal_data),
    ("source_mix", interleave_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    work = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{name}")
    return docs
