"""Byte-pair encoding (BPE) and decoding.

Two bytes can only be merged if they are adjacent in some token. Words are split at all other
positions; each distinct fragment is encoded once, independently, and the ids are concatenated.
"""

import json
import re
import string
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlake.llm import arrays
from reviewlake.llm.blocks import Texts, annotate
from reviewlake.llm.merges import MergeTable
from reviewlake.llm.words import Words

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 32 << 20
_NEW_CHUNK_BYTES = 128 << 10
_CHUNKS_PER_CALL = 100

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

# Byte-level vocabularies map the 68 non-printable Latin-1 bytes to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_UNICODE_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, 0x100))
_NUM_CODE_POINTS = 0x100 + len(_NON_PRINTABLE_BYTES)

_ASCII_SPACE = bytes(chr(byte) in string.whitespace for byte in range(256))
_WHITESPACE_END_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_NON_WHITESPACE_END_MASK = bytes(
    byte not in _WHITESPACE_END_BYTES for byte in range(256)
)


class Encoder:
    """The encoding half of a byte-level BPE file in the JSON format of ``tokenizers``.

    That library supplies only the file's normaliser and word splitter, whose results depend on
    its Unicode tables. They see each distinct *chunk*, some white space and what follows it, once.
    """

    def __init__(self, path: str):
        spec = _read_spec(path)
        tokenizer = Tokenizer.from_file(path)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        vocab = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        suffixes = ("", spec["model"].get("end_of_word_suffix") or "")
        self._symbols = np.array(
            [
                [vocab.get(chr(code) + suffix, 0) for code in range(_NUM_CODE_POINTS)]
                for suffix in suffixes
            ]
        )
        self._joinable = np.zeros((_NUM_CODE_POINTS, _NUM_CODE_POINTS), bool)
        for left, right in {pair for token in vocab for pair in pairwise(token)}:
            self._joinable[ord(left), ord(right)] = True

        added_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        token_patterns = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added = re.compile(b"|".join(token_patterns) or b"(?!)")
        self._known_chunks = pa.array(added_tokens, pa.large_binary())
        self._known_ids = _pack_token_ids(
            np.arange(len(added_tokens) + 1), np.array(list(added_tokens.values()))
        )

    def encode(self, texts: Texts) -> tuple:
        """Return each text's packed token ids, caching chunks until ``_CACHE_BYTES`` is reached."""
        chunks = self._split_chunks(texts)
        cache_indices = (
            pc.index_in(chunks.vocabulary, self._known_chunks)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        new_chunks = chunks.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_chunks) + np.arange(
            len(new_chunks)
        )
        blocks = Texts.from_arrow(new_chunks).blocks(_NEW_CHUNK_BYTES)
        ids = pa.concat_arrays(
            [self._known_ids, *(self._encode_chunks(block) for _, block in blocks)]
        )
        if ids.nbytes + self._known_chunks.nbytes + new_chunks.nbytes <= _CACHE_BYTES:
            self._known_chunks, self._known_ids = (
                pa.concat_arrays([self._known_chunks, new_chunks]),
                ids,
            )
        return (chunks.substitute(ids.take(cache_indices)).to_arrow(),)

    def _split_chunks(self, texts: Texts) -> Words:
        """Split before whitespace and around added tokens, where no word or normaliser crosses."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_non_space_end = texts.translate(_NON_WHITESPACE_END_MASK).data
        is_boundary[1:-1] = (
            is_non_space_end[:-1] & texts.translate(_ASCII_SPACE).data[1:]
        )
        is_boundary[texts.bounds] = True
        for start, end in pairwise(texts.bounds.tolist()):
            for match in self._added.finditer(texts.data, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[list(match.span())] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = Texts(texts.data, boundaries).to_arrow()
        return Words.from_arrow(chunks, np.searchsorted(boundaries, texts.bounds))

    def _encode_chunks(self, chunks: Texts) -> pa.Array:
        """Split words between unmergeable bytes and encode each distinct fragment once."""
        words, chunk_word_offsets = self._split_words(self._normalise(chunks))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        word_offsets = arrays.sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[word_offsets] = True
        symbols = self._symbols[is_boundary[1:].astype(np.intp), code_points]
        is_boundary[1:-1] |= ~self._joinable[code_points[:-1], code_points[1:]]

        boundaries = np.flatnonzero(is_boundary)
        chunk_fragment_offsets = np.searchsorted(
            boundaries, word_offsets[chunk_word_offsets]
        )
        fragments = Words.from_arrow(
            _pack_token_ids(boundaries, symbols), chunk_fragment_offsets
        )
        distinct = Texts.from_arrow(fragments.vocabulary)
        merged = self._merges.apply(
            distinct.bounds // TOKEN_ID_DTYPE.itemsize,
            distinct.data.view(TOKEN_ID_DTYPE),
        )
        return fragments.substitute(_pack_token_ids(*merged)).to_arrow()

    def _normalise(self, chunks: Texts) -> list[str]:
        """Normalise all chunks in one call, delimited by an unused private-use character."""
        strings = [
            chunk.decode(errors="replace") for chunk in chunks.to_arrow().to_pylist()
        ]
        if self._normalizer is None:
            return strings
        all_text = "".join(strings)
        delimiter = next(
            char for char in map(chr, count(0xF0000)) if char not in all_text
        )
        return self._normalizer.normalize_str(delimiter.join(strings)).split(delimiter)

    def _split_words(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """Return the words in the byte-level alphabet, and each chunk's offsets into them.

        Chunks are batched into one pre-tokenizer call if concatenation preserves their boundaries.
        """
        offsets = arrays.sizes_to_offsets(np.fromiter(map(len, chunks), np.int64))
        batch_boundaries = [
            index
            for index, (previous, chunk) in enumerate(pairwise(chunks), 1)
            if index % _CHUNKS_PER_CALL == 0
            or not previous[-1:].strip()
            or chunk[:1] != " "
        ]
        words, starts = [], []
        for batch_start, batch_end in pairwise([0, *batch_boundaries, len(chunks)]):
            pre_tokens = self._splitter.pre_tokenize_str(
                "".join(chunks[batch_start:batch_end])
            )
            words += [word for word, _ in pre_tokens]
            starts.append(
                np.array([start for _, (start, _) in pre_tokens], np.int64)
                + offsets[batch_start]
            )
        return words, np.searchsorted(np.concatenate(starts), offsets)


class Decoder:
    """BPE decoder that outputs bytes, or space-separated tokens if the file defines no decoder."""

    def __init__(self, path: str):
        spec = _read_spec(path)
        has_decoder = spec["decoder"] is not None
        if has_decoder and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"Unsupported decoder: {spec['decoder']['type']}")
        to_bytes = _token_to_bytes if has_decoder else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._tokens = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )
        self._separator = b"" if has_decoder else b" "

    def decode(self, packed: Texts) -> tuple:
        """Decode each row of packed ids to text, skipping out-of-vocabulary ids."""
        ids = np.minimum(packed.data.view(TOKEN_ID_DTYPE), len(self._tokens) - 1)
        valid_indices = np.flatnonzero(
            self._tokens.is_valid().to_numpy(zero_copy_only=False)[ids]
        )
        offsets = np.searchsorted(
            valid_indices, packed.bounds // TOKEN_ID_DTYPE.itemsize
        )
        tokens = arrays.to_list_array(offsets, self._tokens.take(ids[valid_indices]))
        return (pc.binary_join(tokens, pa.scalar(self._separator, pa.large_binary())),)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    The ids match ``tokenizers`` with no inserted tokens, truncation or padding; a special token
    that appears literally in a text gets its own id. The file is read once, on the driver.

    Null texts have no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are independent, so
    duplicates get identical results. Existing columns with an output column's name are replaced.
    """
    encoded = annotate(
        docs, F.col(text_col), "token_ids binary", Encoder(tokenizer_path).encode
    )
    return encoded.withColumn(
        "n_tokens", (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def decode_tokens(
    df: DataFrame, tokenizer_path: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed ids to add or replace ``decoded``, keeping special tokens; null gives ""."""
    decoded = annotate(
        df, F.col(ids_col), "decoded binary", Decoder(tokenizer_path).decode
    )
    return decoded.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _pack_token_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    return Texts(
        ids.astype(TOKEN_ID_DTYPE).view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize
    ).to_arrow()


def _read_spec(path: str) -> dict:
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        spec["model"].get("type", "BPE") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or any(spec["model"].get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec
