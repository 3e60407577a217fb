"""Token ids against the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from kibble.llm import packing


@pytest.mark.parametrize("text", [
    "<|endoftext|>", "one <|endoftext|> two", "end.  <|endoftext|>\n\n next", "a<|endoftext|><|endoftext|>b  ", "<|endoftext| >", "plain  text\n", ""])
def test_ids_are_those_of_tokenizers(text):
    """The texts are made up for this test."""
    file = packing.rank_file()
    expected = Tokenizer.from_file(os.path.splitext(file)[0] + ".json").encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.Encoder(file)(text), np.uint32).tolist() == expected
