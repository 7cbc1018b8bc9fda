"""Sentence patterns from common license notices, and the rules that map them to licenses.

Patterns follow the published license texts. Licenses are named by their SPDX identifiers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Reuse categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "none",
    "unknown",
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Prefilter: every license sentence contains one of these, so other texts skip sentence splitting.
KEYWORD_PATTERN = "(?i)licen[cs]|right|permi|distribut|provided|under|subject|govern|endorse|liable|domain|gpl|©"

# Spelling variants in a normalized sentence, mapped to their canonical forms.
SPELLING_REPLACEMENTS = {
    r"\blicenc": "licens",
    r"\b(?:v|ver|version) ?(?=\d)": "",
    r"gplv?(?=\d)": "gpl ",
    r"\b(?:gnu )?(?:lesser|library) general public license": "lgpl",
    r"\b(?:gnu )?affero general public license": "agpl",
    r"\b(?:gnu )?general public license": "gpl",
    r"\bcreative commons": "cc",
    r"\bcc attribution": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
}


@dataclass(frozen=True)
class LicenseRule:
    """A license and the sequence of consecutive sentence IDs that identifies it.

    IDs are separated by spaces. ``a|b`` matches either ID, and ``a?`` is optional.
    """

    name: str
    terms: str
    sequence: str

    @property
    def pattern(self) -> str:
        """The sequence as a regular expression over sentence IDs in angle brackets."""
        return re.sub(r"([\w|]+)(\??) ?", r"(?:<(?:\1)>)\2", self.sequence)


_GRANT_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available|provided|covered|modify it) under"
    "|subject to|governed by|^license|spdx license identifier)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)?(?: gnu)?"
)
_PUBLISHED_BY_PATTERN = (
    "(?: license)?(?: as published by the free software foundation(?: either)?)?"
)

# Licenses that a single sentence can grant, as (category, name pattern). Longer names come first.
_NAMED_LICENSES = {
    "Apache-2.0": ("permissive", "apache(?: software)?(?: license)? 2"),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "MPL-2.0": ("copyleft", "(?:mozilla public license|mpl) 2"),
    "AGPL-3.0": ("copyleft", f"agpl{_PUBLISHED_BY_PATTERN} 3"),
    "LGPL-3.0": ("copyleft", f"lgpl{_PUBLISHED_BY_PATTERN} 3"),
    "LGPL-2.1": ("copyleft", f"lgpl{_PUBLISHED_BY_PATTERN} 2 1"),
    "GPL-3.0": ("copyleft", f"gpl{_PUBLISHED_BY_PATTERN} 3"),
    "GPL-2.0": ("copyleft", f"gpl{_PUBLISHED_BY_PATTERN} 2"),
    "LicenseRef-GNU": ("copyleft", "[al]?gpl"),
    "CC-BY-NC-SA-4.0": ("non_commercial", "cc by nc sa 4"),
    "CC-BY-NC-ND-4.0": ("non_commercial", "cc by nc nd 4"),
    "CC-BY-NC-4.0": ("non_commercial", "cc by nc 4"),
    "LicenseRef-CC-BY-NC": ("non_commercial", "cc by nc"),
    "CC-BY-ND-4.0": ("no_derivatives", "cc by nd 4"),
    "CC-BY-SA-4.0": ("copyleft", "cc by sa 4"),
    "CC-BY-SA-3.0": ("copyleft", "cc by sa 3"),
    "CC-BY-4.0": ("permissive", "cc by 4"),
    "CC-BY-3.0": ("permissive", "cc by 3"),
    "CC0-1.0": ("public_domain", "cc ?0|cc zero"),
    "Unlicense": ("public_domain", "unlicense"),
}


def _make_grant_id(spdx_id: str) -> str:
    return "grant_" + re.sub(r"\W", "_", spdx_id.removeprefix("LicenseRef-").lower())


SENTENCE_PATTERNS = {
    "denial": "(?:not|never|no longer|isn t)(?: be)? (?:licensed|released|distributed) under",
    **{
        _make_grant_id(spdx_id): f"{_GRANT_PATTERN} (?:{pattern})"
        for spdx_id, (_, pattern) in _NAMED_LICENSES.items()
    },
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_permission": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose "
        "with or without fee is hereby granted provided"
    ),
    "bsd_permission": "redistribution and use in source and binary forms with or without",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "gnu_no_warranty": "distributed in the hope that it will be useful but without any warranty",
    "gnu_copy": "you should have received a copy of the [al]?gpl",
    "unencumbered": "free and unencumbered software released into the public domain",
    "public_domain": "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "as_is": "(?:provided|distributed)(?: [a-z]+){0,8} as is",
    "no_liability": "in no event shall(?: [a-z]+){1,12} be liable",
    "grant_unlisted": "licensed under|spdx license identifier",
    "rights_reserved": "all rights reserved",
    "copyright": r"copyright (?:c|\d{4})",
}

# "All rights reserved" before a grant is boilerplate, so the grant's rule consumes it.
_HEADER_SEQUENCE = "copyright? rights_reserved?"
_BSD_SEQUENCE = f"{_HEADER_SEQUENCE} bsd_permission bsd_source? bsd_binary"

RULES = (
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_SEQUENCE} bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_SEQUENCE),
    LicenseRule("MIT", "permissive", f"{_HEADER_SEQUENCE} mit_permission mit_notice"),
    LicenseRule("ISC", "permissive", f"{_HEADER_SEQUENCE} isc_permission"),
    LicenseRule("Unlicense", "public_domain", "unencumbered"),
    *(
        LicenseRule(spdx_id, category, f"{_HEADER_SEQUENCE} {_make_grant_id(spdx_id)}")
        for spdx_id, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", "rights_reserved"),
)
