"""Text samples for the corpus tests. All are synthetic, including the insults and chat turns."""

from __future__ import annotations

import random
import re
import string

# Edge cases that commonly break tokenization and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "  leading and   trailing  \n\n",
    "a\nb\na\n\n\na \n \n \nb\r\nb\r\n",
    "la la la la la la",
    "ÉCOLE école İstanbul straße no-break em\u0085next　wide",
    "日本語のテキスト 🙂🙂 é \U0010fffd \x00 nul\x00",
    "it's they're I'LL 'quoted' 3.14 1234567 a,b;c #*$%&|<>",
    "<s> </s> <unk> <0x0A> ▁ a▁b ▁▁",
    "before<|endoftext|>after \n\n<|endoftext|>  <|endoftext|",
    "x" * 3000 + " " * 70 + "ab" * 900,
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with word frequencies heavily skewed toward low word IDs."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))
