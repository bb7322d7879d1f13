"""Tests that token counts match the reference tokenizer's encoding."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from crossgrain.llm.token_counts import (
    count_tokens,
    load_verified_vocabulary,
    create_token_counter,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|end",
    " the",
    "'s",
    "'LL",
    "42",
    *" \n\x1c\x85\xa0é",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tools(request):
    vocabulary = load_verified_vocabulary(request.param)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    def reference_count(text):
        return len(tokenizer.encode(text or "", add_special_tokens=False))

    return vocabulary, create_token_counter(vocabulary), reference_count


@settings(max_examples=500, deadline=None)
@given(pieces=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)))
def test_count_matches_tokenizer_for_arbitrary_text(tools, pieces):
    _, counter, reference_count = tools
    assert counter.count("".join(pieces)) == reference_count("".join(pieces))


def test_count_matches_tokenizer_for_ascii_and_recent_unicode_characters(tools):
    _, counter, reference_count = tools
    for code_point in [
        *range(0x180),
        *range(0x870, 0x8A0),
        *range(0x10900, 0x33500, 61),
    ]:
        text = "the{0}'s 1{0}2 {0}{0}  .{0}".format(chr(code_point))
        assert counter.count(text) == reference_count(text), hex(code_point)


def test_counts_edge_case_rows_without_truncation(spark, tools):
    vocabulary, _, reference_count = tools
    rows = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), vocabulary
    ).collect()
    assert [(row.n_bytes, row.n_tokens) for row in rows] == [
        (len((text or "").encode()), reference_count(text))
        for _, text, *_ in make_edge_case_rows()
    ]
    assert_conflicting_columns_preserved(rows)
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_only_verified_tokens_skip_bpe_merges(tmp_path):
    # "abc" is in the vocabulary, but "b" and "c" merge first and no rule merges "a" with "bc".
    token_ids = {
        token: token_id for token_id, token in enumerate("a b c bc ab abc".split())
    }
    tokenizer = Tokenizer(models.BPE(token_ids, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tiny.json"))
    counter = create_token_counter(load_verified_vocabulary("tiny.json", str(tmp_path)))
    encode_calls = []
    counter._encode = lambda piece: encode_calls.append(
        piece
    ) or tokenizer.model.tokenize(piece)
    assert counter.count("ab abc bc a") == 5 and encode_calls == ["abc"]
