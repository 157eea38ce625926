"""Batch tokenization that produces exactly the same ids as the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries, and words repeat, so each distinct word in a
block of texts is encoded once. Each text's token ids are then gathered from those of its words.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from linetally.llm.words import to_blobs, from_blobs

# The regex that byte-level BPE uses to split text before applying merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Fast path: short words in long-established Unicode scripts use tiktoken, which applies the same
# merges several times faster. The two libraries may classify newer characters differently.
_PLAIN_WORD = r"^[\x00-\x{52F}]{0,64}$"
_SEPARATOR = "\uffff"
_WORD_BATCH_SIZE = 1 << 15


class TextEncoder:
    """A tokenizer built from ``definition``, the contents of a ``tokenizers`` JSON file.

    No special tokens are added, and nothing is truncated or padded.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        self._spare_id = max([*ids, *(token["id"] for token in added_tokens)]) + 1
        self.dtype = np.min_scalar_type(self._spare_id)
        self._added = [token["content"] for token in added_tokens]
        self._merger = self._fast_merger(config) if _is_plain_byte_bpe(config) else None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as the raw bytes of a ``dtype`` array."""
        return next(self.encode_parts([texts]))

    def encode_parts(self, batches: Sequence[pa.Array]) -> Iterator[pa.Array]:
        """Encode batches one at a time. Only the words are held in memory across all batches."""
        if self._merger is None:
            yield from (self._encode_each(texts.cast(pa.binary())) for texts in batches)
            return
        words, text_offsets = zip(*map(self._cut, batches))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        encoded = self._encode_words(words.dictionary)
        remaining_indices = words.indices
        for offsets in text_offsets:
            ids, word_offsets = from_blobs(
                encoded.take(remaining_indices[: offsets[-1]]), self.dtype
            )
            remaining_indices = remaining_indices[offsets[-1] :]
            yield to_blobs(ids, word_offsets[offsets])

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words and return it with each text's offsets into it."""
        raw_bytes, offsets = from_blobs(texts, np.uint8)
        is_word_start = np.zeros(len(raw_bytes) + 1, bool)
        is_word_start[1:-1] = _word_boundaries(raw_bytes)
        # The lookahead for a text's last byte falls in the next text, so it must not cause a split.
        is_word_start[offsets - 1] = False
        # The same applies before an added token, which the pattern sees as the end of the text.
        for first_byte in {token.encode()[0] for token in self._added}:
            is_word_start[np.flatnonzero(raw_bytes[1:] == first_byte)] = False
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return to_blobs(raw_bytes, word_offsets), np.searchsorted(word_offsets, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words.view(pa.string()), _PLAIN_WORD)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        needs_fallback = pc.invert(is_plain)
        plain_words = words.filter(is_plain)
        batch_starts = range(0, len(plain_words), _WORD_BATCH_SIZE)
        encoded = [
            self._encode_plain(plain_words.slice(start, _WORD_BATCH_SIZE))
            for start in batch_starts
        ]
        encoded.append(self._encode_each(words.filter(needs_fallback)))
        return pa.concat_arrays(encoded).take(pc.rank(needs_fallback).to_numpy() - 1)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        word_list = pa.ListArray.from_arrays([0, len(words)], words)
        text = (
            pc.binary_join(word_list, _SEPARATOR.encode())[0].as_py().decode()
            + _SEPARATOR
        )
        ids = self._merger.encode_to_numpy(text, allowed_special="all")
        is_separator = ids == self._spare_id
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_blobs(
            ids[~is_separator].astype(self.dtype), np.append(0, end_offsets)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        ids_per_text = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        )
        return pa.array(
            [np.array(ids, self.dtype).tobytes() for ids in ids_per_text], pa.binary()
        )

    def _fast_merger(self, config: dict) -> tiktoken.Encoding:
        # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
        printable_bytes = [byte for byte in range(33, 256) if chr(byte).isprintable()]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), 256)
        )
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self._added
        }
        special_tokens = {_SEPARATOR: self._spare_id}
        return tiktoken.Encoding(
            "",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for ``definition``, cached per worker."""
    return TextEncoder(definition)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer encodes words independently, applying merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and merged_ids == sorted(merged_ids)
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _word_boundaries(raw_bytes: np.ndarray) -> np.ndarray:
    """Flag, for each byte but the first, whether ``_PRETOKENIZER_PATTERN`` must split before it.

    It always splits between a letter and a period or comma, and before the last whitespace
    character that precedes non-whitespace.
    """
    previous = raw_bytes[:-1]
    current = raw_bytes[1:]
    following = raw_bytes[2:]
    is_boundary = ((previous | 0x20) - ord("a") < 26) & (
        (current == ord(".")) | (current == ord(","))
    )
    # No whitespace character starts with a byte from 0x21 to 0x7E, or from 0xC3 to 0xE0.
    is_non_whitespace = (following - 0x21 <= 0x7E - 0x21) | (
        following - 0xC3 <= 0xE0 - 0xC3
    )
    is_boundary[:-1] |= (
        (current[:-1] == ord(" ")) | (current[:-1] == ord("\n"))
    ) & is_non_whitespace
    return is_boundary
