"""Batch encoding of texts to token ids with a byte-level BPE vocabulary in the ``tokenizers`` library format."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from feira.llm.batches import (
    MemoizedFunction,
    to_list_array,
    prefix_sums,
    split_between,
    to_numpy,
    to_utf8_buffers,
)

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to code points from 256 upwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Final UTF-8 byte of each non-ASCII whitespace character.
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x80, 0x3001) if chr(code).isspace()
]

# A space followed by a word in Latin, Greek or Cyrillic script. These ranges are stable across Unicode versions.
_COMMON_WORD = r"^ [!-~\x{C0}-\x{4FF}][\n -~\x{C0}-\x{4FF}]*$"


class BytePairEncoder:
    """A faster, batched equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    Pre-tokenization always splits between a word and the next space, so each distinct word is encoded only once.
    Common words are encoded by ``tiktoken`` with the same vocabulary; the rest fall back to the original tokenizer.
    The tokenizer file is read at construction, and its contents are serialized to the tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        if not _is_plain_byte_level(json.loads(self._definition)):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer with its ids in the order of its merges"
            )
        self._encode = MemoizedFunction(self._encode_words)
        self._separable = np.zeros((256, 256), bool)
        self._separable[ord("!") :, ord(" ")] = True
        self._separable[_WHITESPACE_LAST_BYTES, ord(" ")] = False

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_between(texts, self._separable)
        return words.expand(self._encode(words.vocabulary))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """A ``tiktoken`` encoding that uses the token ids as merge ranks, and the byte length of each token."""
        unprintable = sorted(set(range(256)) - set(_PRINTABLE))
        code_point_to_byte = {
            256 + index: byte for index, byte in enumerate(unprintable)
        }
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(code_point_to_byte).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        return (
            tiktoken.Encoding(
                "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            ),
            token_lengths,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_common = to_numpy(pc.match_substring_regex(words, _COMMON_WORD)) & (
            to_numpy(pc.binary_length(words)) < 256
        )
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_common &= ~to_numpy(pc.match_substring(words, added_token.content))

        fast_encoder, token_lengths = self._merger
        data, offsets = to_utf8_buffers(words.filter(is_common))
        ids = fast_encoder.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        ).astype(np.int32)
        common_ids = to_list_array(
            np.searchsorted(prefix_sums(token_lengths[ids]), offsets), ids
        )
        fallback_words = words.filter(~is_common).to_pylist()
        fallback_encodings = (
            self._tokenizer.encode(word, add_special_tokens=False)
            for word in fallback_words
        )
        encoded = pa.concat_arrays(
            [
                common_ids,
                pa.array([enc.ids for enc in fallback_encodings], common_ids.type),
            ]
        )
        return encoded.take(
            np.where(
                is_common, np.cumsum(is_common), len(common_ids) + np.cumsum(~is_common)
            )
            - 1
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [config.get(name) for name in ("normalizer", "truncation", "padding")]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    ]
    unsupported += [
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))
