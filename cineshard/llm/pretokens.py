"""Vectorized pre-tokenization of text batches for a byte-level BPE tokenizer.

The tokenizer splits text into runs of letters, digits, symbols or whitespace, and merges bytes only
within a run. A text's token ids are therefore the concatenated ids of its pre-tokens.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cineshard.llm.arrays import concat_ranges, prefix_sums
from cineshard.llm.batches import TokenizedTexts, to_byte_buffers, to_binary_array

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_CODE_POINTS = 0x110000


def validate_byte_level(tokenizer_json: str) -> None:
    """Raise ``ValueError`` unless the tokenizer encodes each pre-token independently."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    context_flags = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE without normaliser or prefix space is supported"
        )


class PreTokenizer:
    """Splits texts into pre-tokens and encodes them with the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core, so library threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(special_tokens.values(), key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        # In a byte-level vocabulary, each character of a token represents one byte.
        token_ids = range(self._tokenizer.get_vocab_size(False) + len(special_tokens))
        tokens = (
            special_tokens.get(i) or self._tokenizer.id_to_token(i) or ""
            for i in token_ids
        )
        self._token_bytes = np.fromiter(map(len, tokens), np.int64)
        self._kinds = np.zeros(_CODE_POINTS, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes() + bytes(128)

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split valid UTF-8 texts into pre-tokens.

        An apostrophe stays attached to the letters after it. The library distinguishes contractions
        from quotes when it encodes the pre-token.
        """
        data, text_bounds = to_byte_buffers(texts)
        kinds, multibyte_starts, widths = self._byte_kinds(data)
        matches = [match.span() for match in self._special.finditer(memoryview(data))]
        special_spans = np.array(matches, np.int64).reshape(-1, 2)
        text_indices = np.searchsorted(text_bounds, special_spans - [0, 1], "right")
        special_spans = special_spans[text_indices[:, 0] == text_indices[:, 1]]
        is_forced_split = np.zeros(len(data) + 1, bool)
        is_forced_split[text_bounds] = is_forced_split[special_spans] = True

        is_split = np.zeros_like(is_forced_split)
        is_split[1:-1] = (kinds[1:] != kinds[:-1]) & ~(
            (data[:-1] == ord("'")) & (kinds[1:] == _LETTER)
        )
        # Split the last character off a whitespace run. A plain space joins the next pre-token.
        last_space = np.flatnonzero(
            (kinds[:-1] == _SPACE) & is_split[1:-1] & ~is_forced_split[1:-1]
        )
        is_split[last_space + 1] = data[last_space] != ord(" ")
        is_multibyte = data[last_space] >= 0x80
        last_space[is_multibyte] = multibyte_starts[
            np.searchsorted(
                multibyte_starts + widths, last_space[is_multibyte], "right"
            )
        ]
        is_split[last_space] = True
        is_split[
            concat_ranges(
                special_spans[:, 0], special_spans[:, 1] - special_spans[:, 0]
            )
        ] = False

        offsets = np.flatnonzero(is_split | is_forced_split)
        encoded = to_binary_array(data, offsets).dictionary_encode()
        bounds = np.searchsorted(offsets, text_bounds)
        return TokenizedTexts(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            bounds,
            offsets[:-1],
            offsets[1:],
        )

    def encode(
        self, pretokens: pa.Array, batch_size: int = 200
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``pretokens`` and each pre-token's bounds in them."""
        data, bounds = to_byte_buffers(pretokens)
        # The library always splits between a visible character and a space, and is faster on fewer,
        # longer strings, so pre-tokens that meet at such a boundary are passed as one string.
        prev_byte = data[bounds[1:-1] - 1]
        next_byte = data[bounds[1:-1]]
        is_split = np.ones(len(bounds), bool)
        is_split[1:-1] = (
            (next_byte != ord(" ")) | (prev_byte <= ord(" ")) | (prev_byte > ord("~"))
        )
        is_split[::batch_size] = True
        ids = [np.zeros(0, np.uint32)]
        for start in range(0, len(pretokens), batch_size):
            batch = slice(start, start + batch_size + 1)
            strings = (
                to_binary_array(data, bounds[batch][is_split[batch]])
                .view(pa.string())
                .to_pylist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [strings], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(ids)
        return ids, np.searchsorted(prefix_sums(self._token_bytes[ids]), bounds)

    def _byte_kinds(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each byte's character class, and the starts and widths of multibyte characters."""
        kinds = np.frombuffer(bytearray(data).translate(self._ascii_kinds), np.uint8)
        starts = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[starts].astype(np.int64)
        widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        code_points = lead_bytes & (0x7F >> widths)
        for offset in (1, 2, 3):
            pending = np.flatnonzero(widths > offset)
            code_points[pending] = (
                code_points[pending] << 6 | data[starts[pending] + offset] & 0x3F
            )
        kinds[concat_ranges(starts, widths)] = np.repeat(
            self._kinds_of(code_points), widths
        )
        return kinds, starts, widths

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the library for uncached ones to match its Unicode version."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        probes = {"a": _LETTER, "1": _DIGIT, "!": _SIGN}
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            matches = (
                kind
                for prefix, kind in probes.items()
                if len(split(prefix + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds[code_points]
