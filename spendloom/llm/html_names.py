"""Score elements by the names in ``class``, ``id`` and ``role``, using statistics learned from labelled pages.

No word has a hard-coded role. Training counts how often elements with a given name contain main text. Ids are
counted separately from classes, because an id is often just an anchor that repeats a heading on an arbitrary topic.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

FURNITURE, CONTENT = "furniture", "content"

# A name implies a role if at least this share of the training elements with that name had the role.
_ROLE_SHARE_THRESHOLD = 0.85

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Names such as "has-sidebar" and "tag-social" do not describe the element itself.
_MODIFIER = re.compile(r"(?:^|[_-])(?:has|with|no|category|tag)[_-]")

Name = tuple[str, tuple[str, ...]]


def extract_names(attributes: Mapping[str, str | None]) -> list[Name]:
    """Return a full-name key and per-word keys for each name in the attributes."""
    names = []
    for attribute, prefix in (
        ("class", "class"),
        ("role", "class"),
        ("itemprop", "class"),
        ("id", "id"),
    ):
        for name in (attributes.get(attribute) or "").split():
            if (
                words := [word.lower() for word in _WORD.findall(name)]
            ) and not _MODIFIER.search(name):
                names.append(
                    (
                        f"{prefix}={'-'.join(words)}",
                        tuple(f"{prefix}~{word}" for word in words),
                    )
                )
    return names


def get_name_keys(names: Iterable[Name]) -> set[str]:
    """Return all full-name and per-word keys of the names."""
    return {key for full_key, word_keys in names for key in (full_key, *word_keys)}


@dataclass(frozen=True)
class Lexicon:
    """Maps each key seen often enough in training to its content share: the fraction of its elements with main text."""

    shares: Mapping[str, float] = field(default_factory=dict)

    def share(self, names: Iterable[Name]) -> float | None:
        """Return the lowest content share among the names, falling back to per-word keys for unknown names."""
        keys = (
            key
            for full_key, word_keys in names
            for key in ((full_key,) if full_key in self.shares else word_keys)
        )
        return min(
            (self.shares[key] for key in keys if key in self.shares), default=None
        )


def role_from_share(share: float | None) -> str | None:
    """Return the role implied by a content share, or ``None`` if the share is missing or inconclusive."""
    if share is None:
        return None
    return (
        CONTENT
        if share >= _ROLE_SHARE_THRESHOLD
        else FURNITURE if share <= 1 - _ROLE_SHARE_THRESHOLD else None
    )
