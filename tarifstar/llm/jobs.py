"""Jobs over the tables ``documents``, ``pages`` and ``embeddings`` with production settings.

Each function takes the session and the folder of tables, applies one operator
to the whole table and returns its result, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifstar.llm.bpe import encode
from tarifstar.llm.language import identify, learn
from tarifstar.llm.mixing import mix
from tarifstar.llm.near_duplicates import near_duplicates
from tarifstar.llm.neighbours import nearest_neighbours
from tarifstar.llm.personal_data import KINDS, find_personal_data, learn_patterns
from tarifstar.llm.phrases import collocations
from tarifstar.llm.quality_rules import apply_rules
from tarifstar.llm.repeated_text import remove_repeated_text
from tarifstar.llm.sharding import shard_by_bytes
from tarifstar.llm.token_counts import count_tokens
from tarifstar.llm.warc import read_archives, write_archives
from tarifstar.sources.storage import new_run_dir, read_table

SHARDS = 8
#: The tokenizers' files in the folder that TOKENIZER_DIR names: for token ids, and for token counts.
TOKENIZER = "word_bpe_49k.json"
COUNTED_TOKENIZER = "byte_bpe_50k.json"
#: Tokens that a model takes at once.
CONTEXT_TOKENS = 1024


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: numbers of e-mail, IP, card and phone spans found by format, their digest, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, learn_patterns(docs))
    by_format = F.filter("spans", lambda s: s["by_format"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(by_format, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(joined(by_format), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its shingle set, its group of near copies, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: measures of its text and the verdict of the quality rules."""
    return apply_rules(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and describe each record."""
    archives = write_archives(read_table(spark, folder, "pages"), new_run_dir(spark, "warc"))
    return read_archives(spark, archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard among eight of nearly equal bytes, and its slot in the shard."""
    dealt = shard_by_bytes(read_table(spark, folder, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number and digest of its token ids, and digest of the text that they decode to."""
    encoded = encode(read_table(spark, folder, "documents"), tokenizer_file(), decode=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes and tokens, whether it is too long for a model, and how many characters aren't."""
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer_file(COUNTED_TOKENIZER), CONTEXT_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "fitting_chars")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, with their Euclidean distances."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its place in a mix of all sources in which small sources get more than their share."""
    return mix(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_slot", "mix_place", "mix_block")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes and spans removed as repeats of earlier text, and the digest of what remains."""
    cleaned = remove_repeated_text(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the 2,000 phrases whose words most prefer each other's company."""
    return collocations(read_table(spark, folder, "documents"))


def _is_held_out(doc_id: str) -> Column:
    """A third of the documents, chosen by their ids, that no model learns from; none without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the language of its text, by a model of the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs.where(F.col("doc_id").isNotNull() & ~_is_held_out("doc_id")))
    return identify(docs, model).select("doc_id", _is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
