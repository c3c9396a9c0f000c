"""Batch encoding with the ``tokenizers`` library, using a cache to avoid re-encoding common words.

A byte-level BPE tokenizer never merges across the end of a run of letters or the start of a run of
whitespace. Texts are split into chunks at those boundaries, each distinct chunk is encoded once,
and the token IDs are concatenated. The result is identical to encoding the full texts, which is
the fallback for all other tokenizer types.
"""

import os
from itertools import batched
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_CHUNKS_PER_BATCH = 512
_MAX_CACHED_CHUNKS = 2**20
_MAX_CACHED_BYTES = 2**25

# Texts are split only before bytes below this value: whitespace, digits and most punctuation.
_FIRST_LETTER = ord("A")

# All characters classified as whitespace in current or earlier Unicode versions.
_WHITESPACE_CHARS = [
    chr(code) for code in range(0x3001) if chr(code).isspace() or code == 0x180E
]


class BulkEncoder:
    """Per-task tokenizer loaded from JSON. Never adds special tokens, truncates or pads."""

    def __init__(self, tokenizer_json: str, specials_as_text: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._widths = (
            _get_token_byte_lengths(tokenizer)
            if _is_plain_byte_level_bpe(tokenizer)
            else None
        )
        self._cuts = _build_safe_split_table(tokenizer)
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and each text's end offset. Texts must be non-null."""
        if self._widths is None:
            encodings = (
                self._tokenizer.encode(t.as_py(), add_special_tokens=False)
                for t in texts
            )
            ids = pa.array((encoding.ids for encoding in encodings), _TOKEN_IDS_TYPE)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        chunks, text_ends = _split_texts(texts, self._cuts)
        dict_encoded = chunks.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_ends]

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token IDs of each chunk, encoding only cache misses.

        The cache keeps the first chunks seen, which tend to include the most common ones.
        """
        indices = pc.index_in(chunks, self._known).fill_null(-1).to_numpy().copy()
        uncached = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(uncached))
        encoded = map(
            self._encode_pieces, batched(uncached.to_numpy(False), _CHUNKS_PER_BATCH)
        )
        ids = pa.concat_arrays([self._known_ids, *encoded])
        if (
            len(self._known) < _MAX_CACHED_CHUNKS
            and self._known.nbytes < _MAX_CACHED_BYTES
        ):
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(indices)

    def _encode_pieces(self, chunks: tuple[str, ...]) -> pa.Array:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [list(chunks)], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        byte_lengths = [len(chunk.encode()) for chunk in chunks]
        offsets = np.cumsum(self._widths[ids]).searchsorted(
            np.cumsum([0, *byte_lengths]), "right"
        )
        return pa.LargeListArray.from_arrays(offsets, ids)


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return True for a plain byte-level BPE tokenizer, whose tokens cover every input byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if not (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by token ID."""
    length_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        length_by_id[token_id] = len(token.content.encode())
    byte_lengths = np.zeros(max(length_by_id) + 1, np.int64)
    byte_lengths[list(length_by_id)] = list(length_by_id.values())
    return byte_lengths


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that are always safe to split between."""
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(whitespace.encode())] = True
    can_split[[space.encode()[-1] for space in _WHITESPACE_CHARS]] = False
    can_split[list(ascii_letters.encode()), :_FIRST_LETTER] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split


def _split_texts(
    texts: pa.ChunkedArray, can_split: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe boundaries; return the chunks and the cumulative chunk count per text."""
    _, offsets_buffer, data_buffer = pa.concat_arrays(
        texts.cast(pa.large_string()).chunks
    ).buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    candidates = np.flatnonzero(data < _FIRST_LETTER)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = can_split[data[candidates - 1], data[candidates]]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data_buffer
    )
    return chunks, chunk_offsets.searchsorted(text_offsets[1:])
