"""Test that word-by-word encoding produces the same token IDs as encoding the full text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tillworth.llm import tokens
from tillworth.llm.corpus import TOKENIZER_FOLDER_VARIABLE, tokenizer_file
from tillworth.llm.queries import PACKING_TOKENIZER, RECORD_TOKENIZER
from tillworth.llm.tokens import Encoder

TEXT_FRAGMENTS = [*" \n\r\t.,'s!aZ1é́Σ語🙂\x1c\x85\xa0   　", "  ", "<|endoftext|>"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


def assert_matches_unsplit_encoding(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, RECORD_TOKENIZER])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    path = tokenizer_file(request.param)
    return Encoder(path, end_id=7), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(TEXTS)
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_token_ids_match_reference_tokenizer(encoders, texts):
    assert_matches_unsplit_encoding(*encoders, texts)


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 3000)
    for seed in range(5):
        assert_matches_unsplit_encoding(
            *encoders, [generate_text(seed), generate_text(seed + 1)]
        )


def test_position_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    assert_matches_unsplit_encoding(
        Encoder(str(tmp_path / "prefixing.json"), 7), tokenizer, [generate_text(1)]
    )


def test_tokenizer_folder_is_required(monkeypatch):
    monkeypatch.delenv(TOKENIZER_FOLDER_VARIABLE)
    assert tokenizer_file("a.json", "somewhere") == "somewhere/a.json"
    with pytest.raises(RuntimeError, match=TOKENIZER_FOLDER_VARIABLE):
        tokenizer_file("a.json")
