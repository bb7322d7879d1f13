"""Exact token counting that skips unnecessary BPE merges.

A tokenizer splits text into pre-tokens and encodes each independently. A string in the vocabulary
does not always encode to a single token, because the merge order may segment it differently. Each
vocabulary string is therefore encoded once before the job runs. Pre-tokens verified to be single
tokens are then counted with a set lookup, and merges are applied only to the rest.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import filterfalse
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crossgrain.llm.texts import Reader, annotate

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex used by byte-level tokenizers.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# They map printable Latin-1 bytes to themselves and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 256 + rank
    for rank, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_ASCII = bytes(range(128))
_PRE_TOKEN_CACHE_SIZE = 1 << 18
_MAX_CACHED_LENGTH = 64


@dataclass(frozen=True)
class VerifiedVocabulary:
    """A tokenizer definition and the vocabulary strings verified to encode to a single token."""

    definition: str
    whole_tokens: frozenset[str]


def load_verified_vocabulary(
    file_name: str, tokenizer_dir: str | None = None
) -> VerifiedVocabulary:
    """Load a ``tokenizers`` JSON file and find the vocabulary strings that encode to one token.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable. Only the driver reads
    the file. Tokenizers with dropout or context-dependent added tokens are rejected.
    """
    definition = Path(
        tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], file_name
    ).read_text("utf-8")
    config = json.loads(definition)
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if config["model"].get("dropout") or any(
        token[flag] for token in config["added_tokens"] for flag in unsupported_flags
    ):
        raise ValueError(f"{file_name} does not encode each pre-token in one fixed way")
    tokenizer = Tokenizer.from_str(definition)
    encode = tokenizer.model.tokenize
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    return VerifiedVocabulary(
        definition, frozenset(s for s in vocab if len(encode(s)) == 1)
    )


def count_tokens(documents: DataFrame, vocabulary: VerifiedVocabulary) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the length of each full text in UTF-8 bytes and tokens.

    Counts match the tokenizer's output without BOS/EOS tokens, truncation or padding. A special
    token in the text counts as one. Null and empty texts have zero bytes and zero tokens.
    No shuffle is performed, so duplicate rows are preserved and empty input stays empty.
    """
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def make_reader() -> Reader:
        count = create_token_counter(VerifiedVocabulary(**vocab_broadcast.value)).count
        return lambda texts: [
            (len(text), count(text.decode(errors="replace"))) for text in texts
        ]

    return annotate(documents, make_reader, "n_bytes bigint, n_tokens bigint")


class TokenCounter:
    """A token counter that uses the tokenizer's own normalizer and pre-tokenizer."""

    def __init__(self, tokenizer: Tokenizer, whole_tokens: frozenset[str]):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._encode = tokenizer.model.tokenize
        self._is_whole = whole_tokens.__contains__
        self._remembered = lru_cache(_PRE_TOKEN_CACHE_SIZE)(self.merged_length)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in a text."""
        segments = self._added.split(text)
        total = len(segments) - 1
        for segment in segments:
            pre_tokens = self.pre_tokens(segment)
            to_encode = list(filterfalse(self._is_whole, pre_tokens))
            is_cacheable = max(map(len, to_encode), default=0) <= _MAX_CACHED_LENGTH
            length_fn = self._remembered if is_cacheable else self.merged_length
            total += len(pre_tokens) - len(to_encode) + sum(map(length_fn, to_encode))
        return total

    def pre_tokens(self, text: str) -> list[str]:
        """Normalize a text and split it into pre-tokens, which are encoded independently."""
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text]
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(text)]

    def merged_length(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token after applying merges."""
        return len(self._encode(pre_token))


class ByteLevelCounter(TokenCounter):
    """A counter that splits and looks up raw text, byte-mapping only pre-tokens that need merges.

    The tokenizer's regex may use a different Unicode version than ours. Each non-ASCII character
    is therefore tested once against both, and any text containing a character they split
    differently falls back to the tokenizer's pre-tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, whole_tokens: frozenset[str]):
        unicode_to_byte = {
            code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()
        }
        decodable = (
            token
            for token in whole_tokens
            if unicode_to_byte.keys() >= set(map(ord, token))
        )
        raw_tokens = (
            token.translate(unicode_to_byte).encode("latin-1") for token in decodable
        )
        super().__init__(
            tokenizer, frozenset(b.decode(errors="surrogateescape") for b in raw_tokens)
        )
        self._cut = regex.compile(_BYTE_LEVEL_SPLIT).findall
        self._is_agreed = lru_cache(None)(self._cut_alike)

    def pre_tokens(self, text: str) -> list[str]:
        non_ascii_chars = set(text.encode().translate(None, _ASCII).decode())
        splits_match = all(map(self._is_agreed, non_ascii_chars))
        return self._cut(text) if splits_match else self._cut_by_tokenizer(text)

    def merged_length(self, pre_token: str) -> int:
        return len(
            self._encode(
                pre_token.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
        )

    def _cut_by_tokenizer(self, text: str) -> list[str]:
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]

    def _cut_alike(self, character: str) -> bool:
        probe = character.join(["a", "1", "!", "\n", "\n"])
        return self._cut(probe) == self._cut_by_tokenizer(probe)


def create_token_counter(vocabulary: VerifiedVocabulary) -> TokenCounter:
    """Create the fastest counter compatible with the tokenizer."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    counter_cls = (
        ByteLevelCounter
        if is_plain_byte_level and tokenizer.normalizer is None
        else TokenCounter
    )
    return counter_cls(tokenizer, vocabulary.whole_tokens)
