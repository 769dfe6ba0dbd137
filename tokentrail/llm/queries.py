"""Run each operator with its production settings on a directory of ``<name>.parquet`` tables.

The tables are ``documents``, ``labels`` and ``embeddings``. Vocabulary files are loaded from
the directory in the ``TOKENIZER_DIR`` environment variable. Where a result, or its exact part,
can be expressed in SQL, the equivalent DuckDB query is defined next to the function.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tokentrail.llm import byte_bpe, language_model, packing, quality, top_k, toxicity
from tokentrail.llm.ftrl import SparseWeights
from tokentrail.llm.labelled import in_fold
from tokentrail.llm.license_catalog import builtin_catalog
from tokentrail.llm.licenses import scan_licenses
from tokentrail.llm.minhash import SimilarityConfig
from tokentrail.llm.near_duplicates import find_near_duplicates
from tokentrail.llm.token_counts import PieceCounter, count_tokens
from tokentrail.sources.warehouse import Warehouse

PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0

TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return Warehouse(spark, data_dir).table("documents")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SparseWeights:
    """Train the toxicity classifier on the corpus labels, excluding the test fold."""
    labels = (
        Warehouse(spark, data_dir).table("labels").where(~in_fold(TOXICITY_TEST_FOLD))
    )
    return toxicity.fit_toxicity(read_documents(spark, data_dir), labels)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the corpus labels."""
    labels = Warehouse(spark, data_dir).table("labels")
    return quality.fit_quality(read_documents(spark, data_dir), labels)


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each chunk's sequence assignment, with a CRC-32 checksum instead of its token ids."""
    tokenizer = byte_bpe.ByteBpe.load(vocabulary_path(BYTE_VOCABULARY))
    chunks = packing.chunk_documents(
        documents, tokenizer, END_OF_DOCUMENT_ID, with_ids=False
    )
    return packing.assign_sequences(chunks)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    scored = toxicity.score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    held_out = in_fold(TOXICITY_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over 4,096 tokens."""
    counter = PieceCounter.load(vocabulary_path(PIECE_VOCABULARY))
    return count_tokens(_read_texts(spark, data_dir), counter).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and filter decision."""
    model = train_quality_model(spark, data_dir)
    return quality.score_quality(_read_texts(spark, data_dir), model).drop("text")


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, [word, lead(word) OVER along, lead(word, 2) OVER along] AS three
    FROM placed WINDOW along AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE three[3] IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text license match and line-level license declarations."""
    return scan_licenses(read_documents(spark, data_dir), builtin_catalog(spark))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the documents outside the test fold."""
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    scores = language_model.score_documents(read_documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th embedding's five nearest neighbours by inner product, excluding itself."""
    vectors = top_k.quantize(Warehouse(spark, data_dir).table("embeddings"))
    return top_k.top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = byte_bpe.BpeColumns(
        spark, byte_bpe.ByteBpe.load(vocabulary_path(BYTE_VOCABULARY))
    )
    ids = codec.encode("text")
    digests = read_documents(spark, data_dir).select(
        "doc_id",
        arrow_udf(_describe_ids, "n_tokens long, ids_sha256 string")(ids).alias("ids"),
        arrow_udf(_sha256, "string")(codec.decode(ids)).alias("decoded_sha256"),
    )
    return digests.select("doc_id", "ids.*", "decoded_sha256")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return one row per chunk."""
    return build_packing_manifest(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    return find_near_duplicates(read_documents(spark, data_dir), similarity)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _describe_ids(ids: pa.Array) -> pa.Array:
    joined_ids = pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
    columns = [pc.list_value_length(ids).cast(pa.int64()), _sha256(joined_ids)]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256"])


def _sha256(texts: pa.Array) -> pa.Array:
    digests = [
        hashlib.sha256(text).hexdigest() for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(digests, pa.string())
