"""Licence detection rules: known sentence patterns and the sentence sequences that identify each licence.

Patterns are matched against normalised sentences: lower case, American spelling, single spaces and no punctuation
except the dot in a version number. Wording comes from the public licence texts; names are SPDX identifiers.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence, its category and the ordered sentence identifiers to match. A ``?`` suffix marks one as optional."""

    license: str
    category: str
    sentences: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "restricted",
    "copyleft",
    "unknown",
    "permissive",
    "public_domain",
)

# A normalised sentence that matches no pattern and none of these keywords is ordinary text, which interrupts a notice.
KEYWORDS = (
    *(
        "licens",
        "copyright",
        "rights",
        "permission",
        "redistribut",
        "warrant",
        "liable",
    ),
    *(
        "public domain",
        "creative commons",
        "creativecommons",
        "cc by",
        "cc0",
        "gpl",
        "advertising",
    ),
    *("released under", "distributed under", "published under", "available under"),
)

# Prefilter substrings: every sentence pattern and keyword requires one of these in the raw text. None spans multiple
# words, so line wrapping and comment markers cannot break a match.
CUES = (
    *(
        "licens",
        "licenc",
        "copyright",
        "©",
        "rights",
        "permission",
        "redistribut",
        "warrant",
        "liable",
    ),
    *(
        "domain",
        "commons",
        "cc",
        "gpl",
        "advertising",
        "endorse",
        "under",
        "governed",
        "subject",
        "covered",
    ),
)

_VERB = r"(?:licensed|released|distributed|published|available|provided|offered|modify it|used)"
_GRANT = rf"(?:{_VERB} under|governed by|subject to the terms of|covered by|^license|spdx license identifier)"
_OR_LATER = r"(?=.{0,80}\b(?:or|any) later\b)"


def _grant_pattern(name_pattern: str) -> str:
    return rf"{_GRANT}\b.{{0,100}}?\b(?:{name_pattern})(?![\w.])"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"(?:version |v ?)?{major}" + (
        r"(?:\.0)?" if minor == "0" else rf"\.{minor}"
    )


def _gnu_grants() -> dict[str, str]:
    families = {
        "AGPL": ("affero general public license|affero gpl|agpl", ["3.0"]),
        "LGPL": (
            "(?:lesser|library) general public license|lesser gpl|lgpl",
            ["2.1", "2.0", "3.0"],
        ),
        "GPL": (
            "(?<!affero |lesser |library )(?:general public license|gpl)",
            ["2.0", "3.0"],
        ),
    }
    grants = {}
    for family, (name_pattern, versions) in families.items():
        for version in versions:
            versioned_pattern = rf"(?:{name_pattern})(?: ?|\b.{{0,70}}?\b(?=v)){_version_pattern(version)}"
            grants[f"{family}-{version}-or-later"] = versioned_pattern + _OR_LATER
            grants[f"{family}-{version}-only"] = f"{versioned_pattern}(?!{_OR_LATER})"
        grants[family] = rf"(?:{name_pattern})(?! ?\d|.{{0,70}}\b(?:version |v ?)\d)"
    return grants


def _creative_commons_grants() -> dict[str, tuple[str, str]]:
    terms = {
        "NC": "(?:nc|non ?commercial)",
        "SA": "(?:sa|share ?alike)",
        "ND": r"(?:nd|no ?deriv\w+(?: works)?)",
    }
    grants = {}
    for modifiers in ([], ["SA"], ["ND"], ["NC"], ["NC", "SA"], ["NC", "ND"]):
        name_pattern = " ".join(
            [
                "(?:cc by|creative commons attribution|org licenses by)",
                *map(terms.get, modifiers),
            ]
        )
        category = (
            "restricted"
            if {"NC", "ND"} & set(modifiers)
            else "copyleft" if modifiers else "permissive"
        )
        family = "-".join(["CC-BY", *modifiers])
        for version in ("2.0", "2.5", "3.0", "4.0"):
            grants[f"{family}-{version}"] = (
                category,
                f"{name_pattern} (?:license )?{_version_pattern(version)}",
            )
        grants[family] = (
            category,
            rf"{name_pattern}(?! (?:{'|'.join(terms.values())})\b| (?:license )?(?:version |v ?)?\d)",
        )
    return grants


# Licences that a single sentence can grant by name, mapped to (category, name pattern).
_NAMED_LICENSES = {
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "BSL-1.0": ("permissive", r"boost software license|bsl 1\.0"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": (
        "permissive",
        "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    ),
    "BSD": (
        "permissive",
        "(?<!clause |simplified |new |modified |revised )bsd (?:style )?license",
    ),
    "Apache-2.0": (
        "permissive",
        f"apache (?:software )?(?:license )?{_version_pattern('2.0')}",
    ),
    "MPL-2.0": (
        "copyleft",
        f"(?:mozilla public license|mpl) ?{_version_pattern('2.0')}",
    ),
    "EPL-1.0": (
        "copyleft",
        f"(?:eclipse public license|epl) ?{_version_pattern('1.0')}",
    ),
    "EPL-2.0": (
        "copyleft",
        f"(?:eclipse public license|epl) ?{_version_pattern('2.0')}",
    ),
    "CC0-1.0": ("public_domain", "cc0|creative commons zero"),
    "Unlicense": ("public_domain", "unlicense"),
    **{name: ("copyleft", pattern) for name, pattern in _gnu_grants().items()},
    **_creative_commons_grants(),
}

# Text that follows a negation in the same sentence is not treated as a licence grant.
NEGATION_PATTERN = rf"\b(?:not|never|no longer|isn t|aren t) (?:be |been )?(?:{_VERB} under|in the public domain|covered by)"

# Fallback for grants of unrecognised licences. Applies only to sentences with no other identifier.
OTHER_GRANT = (
    "Grant:Other",
    rf"\blicensed under\b|{_VERB} under .{{0,60}}\blicense\b|spdx license identifier",
)

SENTENCE_PATTERNS = {
    "Copyright": r"\bcopyright (?:c |\d{4}\b)",
    "AllRights": "all rights reserved",
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "MitAsIs": "the software is provided as is without warranty of any kind",
    "MitLiability": "in no event shall the authors or copyright holders be liable for any claim",
    "IscPermission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "IscAsIs": "the software is provided as is and .{1,60} disclaims? all warranties",
    "BsdPermission": "redistribution and use in source and binary forms",
    "BsdSource": "redistributions? of source code must retain",
    "BsdBinary": "redistributions? in binary form must reproduce",
    "BsdAdvertising": "all advertising materials mentioning features",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ApacheTerms": r"apache license version 2\.0 january 2004",
    "AsfGrant": rf"licenses this file to you under the apache license {_version_pattern('2.0')}",
    "Gpl2Terms": "gnu general public license version 2 june 1991",
    "Gpl3Terms": "gnu general public license version 3 29 june 2007",
    "Unencumbered": "this is free and unencumbered software released into the public domain",
    "PublicDomain": r"\b(?:released|placed|dedicated|work is|file is|code is) (?:in|into|to) the public domain",
    **{
        f"Grant:{name}": _grant_pattern(pattern)
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
}

# Rules apply in order and consume the sentences they match, so a licence must precede any whose text it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BsdPermission BsdSource BsdBinary BsdAdvertising BsdEndorsement?",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BsdPermission BsdSource BsdBinary BsdEndorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BsdPermission BsdSource BsdBinary"),
    LicenseRule("MIT", "permissive", "MitPermission MitNotice MitAsIs? MitLiability?"),
    LicenseRule("MIT-0", "permissive", "MitPermission MitAsIs MitLiability"),
    LicenseRule("ISC", "permissive", "IscPermission IscAsIs"),
    LicenseRule("Unlicense", "public_domain", "Unencumbered PublicDomain"),
    LicenseRule("Apache-2.0", "permissive", "ApacheTerms"),
    LicenseRule("Apache-2.0", "permissive", "AsfGrant"),
    LicenseRule("GPL-2.0-only", "copyleft", "Gpl2Terms"),
    LicenseRule("GPL-3.0-only", "copyleft", "Gpl3Terms"),
    *(
        LicenseRule(name, category, f"Grant:{name}")
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", "PublicDomain"),
    *(
        LicenseRule("Unknown", "unknown", sentence_id)
        for sentence_id in ("MitPermission", "BsdPermission", "IscPermission")
    ),
    LicenseRule("Unknown", "unknown", OTHER_GRANT[0]),
    LicenseRule("All-Rights-Reserved", "proprietary", "AllRights"),
)

# A copyright line directly before a licence is part of that notice, so it doesn't count as All-Rights-Reserved.
PREAMBLE = "Copyright? AllRights? Copyright? AllRights?"
