"""Chat template formatting, parsing and tokenization for conversation turns."""

import base64
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in word length, so text is encoded in chunks, split at word boundaries
# where possible.
_TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,4096}\Z|.{1,4096}(?<=\S)(?=\s)|.{4096}")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opener``, role, ``divider``, text and ``closer``.

    Markers and ``reserved`` strings (other templates' control tokens) that occur in a role or text
    are escaped by inserting a backslash after their first character. Backslashes are doubled.
    Content therefore cannot be mistaken for a marker, and unescaping is lossless.
    """

    opener: str = "<|role|>"
    divider: str = "<|text|>"
    closer: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    learnt_role: str = "assistant"

    def __post_init__(self) -> None:
        forbidden_chars = {"\\", *(marker[:1] for marker in self.markers)}
        for control in (*self.markers, *self.reserved):
            if (
                len(control) < 2
                or control[0] == "\\"
                or forbidden_chars & set(control[1:])
            ):
                raise ValueError(f"{control!r} cannot be escaped without ambiguity")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opener, self.divider, self.closer

    def escape(self, content: str) -> str:
        controls = (*self.markers, *self.reserved)
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", content)

    def unescape(self, escaped: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", escaped)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = re.findall(
            "(?s)" + "(.*?)".join(map(re.escape, self.markers)), formatted
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Load byte-level BPE ranks from a local ``.tiktoken`` file, by default in ``TOKENIZER_DIR``.

    The ranks are serialized with the tasks, so executors do not need a copy of the file.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    entries = (line.rpartition(b" ") for line in file.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


class TurnTokenizer:
    """Tokenizer for chat turns. The three markers get the next ids after the vocabulary."""

    def __init__(self, template: ChatTemplate, vocabulary: dict[bytes, int]) -> None:
        first_marker_id = max(vocabulary.values()) + 1
        self._template = template
        self._marker_ids = range(first_marker_id, first_marker_id + 3)
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=vocabulary,
            special_tokens=dict(zip(template.markers, self._marker_ids)),
        )

    def encode(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a turn's token ids and a loss mask that is true only for ``learnt_role`` text."""
        opener_id, divider_id, closer_id = self._marker_ids
        header = [opener_id, *self._ordinary(role), divider_id]
        token_ids = np.array([*header, *self._ordinary(text), closer_id], np.int32)
        loss_mask = np.zeros(len(token_ids), bool)
        loss_mask[len(header) : -1] = role == self._template.learnt_role
        return token_ids, loss_mask

    def decode(self, token_ids: np.ndarray) -> str:
        return self._encoding.decode(token_ids.tolist(), errors="strict")

    def _ordinary(self, content: str) -> list[int]:
        chunks = _TEXT_CHUNK_PATTERN.findall(self._template.escape(content))
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]
