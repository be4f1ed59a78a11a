"""The ids of the word tokenizer are those of the tokenizer library."""

import os

import numpy as np
from tokenizers import Tokenizer

from seamline.llm.packing import TOKENIZER_FILE, WordTokenizer

# Texts made up for this test: apostrophes, digits, marks and letters that change when lower-cased.
TEXTS = ["", "Don't split 5's or 'tis, a''b _'s_'ll've!", "m²x ½a ªº Ⅷx", "İstanbul's İ! İ", "ǅ ﬁx éa é ́",
         "</w> <|endoftext|>x</w>", "a\x1cb c\x85d", "x" * 3000 + ",b" * 3000, "中文字 の한국어 ไทย ๆ", "a​b ­c",
         "'" * 50 + "s", "a1b2_c'd3're9"]


def test_ids_equal_those_of_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    for found, text in zip(WordTokenizer(path).encode(TEXTS), TEXTS, strict=True):
        assert np.array_equal(found, library.encode(text, add_special_tokens=False).ids), text
