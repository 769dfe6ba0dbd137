"""Shared fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.builders import DataFrameBuilder
from tokentrail.llm.byte_bpe import ByteBpe
from tokentrail.llm.queries import BYTE_VOCABULARY, vocabulary_path

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "score predicted label toxic quality kept n_words n_tokens ids digest key count length piece "
    "rank shingles component_id document row lines"
).split()


@pytest.fixture(scope="session")
def corpus(make: DataFrameBuilder) -> Callable[..., DataFrame]:
    """Build documents with extra columns to expose name collisions. Default IDs start at 0."""

    def build_corpus(
        texts: list[str | None], ids: Iterable[int | None] | None = None
    ) -> DataFrame:
        rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
        extra_columns = {name: lit("extra") for name in CLASHING_NAMES}
        return make.frame("doc_id long, text string", rows).withColumns(extra_columns)

    return build_corpus


@pytest.fixture(scope="session")
def sample_texts(small_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def vocabulary() -> ByteBpe:
    return ByteBpe.load(vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
