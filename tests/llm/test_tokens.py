"""Token ids against the tokenizer's own definition."""

import os

import pytest
from tokenizers import Tokenizer

from lexiclass.llm.tokens import encoder, rank_table


@pytest.mark.parametrize("text", [
    "", "  \n\n x\t\ty ", "I don't DON'T", "½ ² Ⅷ ٣ İ́", "a b　c \x1c\x85\x00", "é" * 900,
    "made-up <|endoftext|> marker<|endoftext|>"])
def test_ids_are_those_of_the_tokenizer(text):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert list(encoder(rank_table())(text)) == reference.encode(text, add_special_tokens=False).ids
