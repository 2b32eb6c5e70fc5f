"""The ids of a ``tokenizers`` vocabulary, by the cheapest way that gives the same result.

A tokenizer that drops white space encodes each word on its own, so a word need be encoded only
once. If it also lower-cases and parts letters from punctuation, plain ASCII words need none of its
normalising and splitting. A probe text shows which of these shortcuts a tokenizer allows.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from starwright.llm.batches import (
    WordEncoder,
    TokenizedWords,
    to_list_array,
    lengths_to_offsets,
    slice_bounds,
)

_PROBE_TEXT = f" It's  a\ttest, of 12\nWords. {ascii_letters} . x É!"
_BYTES_PER_CALL = 2**16
_STEMS_PER_TEXT = 256


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    parts = [pa.array([], pa.list_(pa.int32()))]
    for rows in slice_bounds(pc.binary_length(texts), _BYTES_PER_CALL):
        strings = texts[rows].to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        parts.append(pa.array([each.ids for each in encodings], parts[0].type))
    return pa.concat_arrays(parts)


class _StemEncoder:
    """Encodes words as a lower-case stem and a final mark, with the model alone where it can."""

    def __init__(self, tokenizer: Tokenizer):
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [id for token, id in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._whole = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        self._by_stem = WordEncoder(self._encode_stems)

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        groups = to_list_array(
            [*range(0, len(stems), _STEMS_PER_TEXT), len(stems)], stems
        )
        ids = _encode_texts(
            self._bare, pc.binary_join(groups, pa.scalar(" ", stems.type))
        ).values
        return to_list_array(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )

    def __call__(self, words: pa.Array) -> pa.ListArray:
        stems = pc.ascii_rtrim(words, ".,")
        marks = pc.binary_length(words).to_numpy() - pc.binary_length(stems).to_numpy()
        is_plain = np.asarray(pc.ascii_is_alpha(stems)) & (marks <= 1)
        plain = TokenizedWords.of(
            pc.ascii_lower(stems.filter(is_plain)),
            lengths_to_offsets(1 + marks[is_plain]),
        )
        marked = np.flatnonzero(marks[is_plain])
        is_comma = np.asarray(pc.ends_with(words, ","))[is_plain][marked]
        parts = TokenizedWords(
            pa.concat_arrays([plain.distinct, pa.array([".", ","], stems.type)]),
            np.insert(plain.codes, marked + 1, len(plain.distinct) + is_comma),
            plain.offsets,
        )
        ids = [
            self._by_stem(parts),
            _encode_texts(self._whole, words.filter(~is_plain)),
        ]
        places = np.where(
            is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum()
        )
        return pa.concat_arrays(ids).take(places - 1)


def make_text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """A function from texts to their ids, without special tokens, for a tokenizer's JSON."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole_texts = partial(_encode_texts, tokenizer)
    probe = pa.array([_PROBE_TEXT])
    shortcuts = [whole_texts]
    if getattr(tokenizer.model, "end_of_word_suffix", None):
        shortcuts.insert(0, _StemEncoder(tokenizer))
    for by_word in map(WordEncoder, shortcuts):
        if by_word(TokenizedWords.split(probe)) == whole_texts(probe):
            return lambda texts: by_word(TokenizedWords.split(texts))
    return whole_texts
