"""Sentence patterns for common licence notices, and the rules that map them to licences.

Patterns are matched against normalised sentences: lowercased, with 'licence' spelt 'license' and
each run of non-alphanumeric characters replaced by a single space. For example, 'Version 2.0'
becomes 'version 2 0'.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence, its terms, and the ordered sentence identifiers that make up its notice."""

    license: str
    terms: str
    sentences: tuple[str, ...]


# Categories of licence terms, from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)

# Prefilter: every known sentence contains one of these, so all others can skip pattern matching.
KEYWORDS = (
    "advertising",
    "basis",
    "copyright",
    "domain",
    "endorse",
    "later",
    "licen",
    "permission",
    "provided",
    "redistribution",
    "reserved",
    "terms",
    "under",
    "unencumbered",
    "warranty",
)

_NOT_NEGATED = r"(?<!\b(?:not|never|no longer|isn t|aren t|cannot)(?: be| been| yet)? )"
_GRANT = (
    rf"(?:{_NOT_NEGATED}(?:licensed|released|distributed|published|available|modify it)"
    r"(?: to you)? under(?: the terms(?: and conditions)? of)?(?: the| an?)?"
    r"|licenses this file to you under the|subject to the terms of the"
    r"|spdx license identifier|^license)"
)
_BY_FSF = r"(?: as published by the free software foundation)?(?: either)?"


def _build_version_pattern(version: str) -> str:
    return rf" ?(?:version |v ?)?{version}(?: 0)?(?! ?\d\b)"


# GNU licence family -> (name pattern, versions).
_GNU = {
    "GPL": (r"(?:gnu )?(?:general public license|gpl)", ["2.0", "3.0"]),
    "LGPL": (
        r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ["2.0", "2.1", "3.0"],
    ),
    "AGPL": (r"(?:gnu )?(?:affero general public license|agpl)", ["3.0"]),
}

# Creative Commons licence -> (pattern for the elements after 'Attribution', terms).
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"
_CREATIVE_COMMONS = {
    "CC-BY": ("", "permissive"),
    "CC-BY-SA": (_SA, "copyleft"),
    "CC-BY-ND": (_ND, "no_derivatives"),
    "CC-BY-NC": (_NC, "noncommercial"),
    "CC-BY-NC-SA": (_NC + _SA, "noncommercial"),
    "CC-BY-NC-ND": (_NC + _ND, "noncommercial"),
}

# Licences granted by name in a single sentence: SPDX identifier -> (name pattern, terms).
_NAMED_LICENSES = {
    "MIT": (r"mit(?: license|$)", "permissive"),
    "ISC": (r"isc(?: license|$)", "permissive"),
    "Apache-2.0": (
        r"apache(?: software)?(?: license)?" + _build_version_pattern("2"),
        "permissive",
    ),
    "BSD-2-Clause": (r"(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "BSD-3-Clause": (r"(?:bsd 3 clause|3 clause bsd|new bsd)", "permissive"),
    "MPL-2.0": (
        r"(?:mozilla public license|mpl)" + _build_version_pattern("2"),
        "copyleft",
    ),
    "EPL-2.0": (
        r"(?:eclipse public license|epl)" + _build_version_pattern("2"),
        "copyleft",
    ),
    "CC0-1.0": (r"(?:creative commons )?(?:cc0|cc zero)", "public_domain"),
    "Unlicense": (r"unlicense", "public_domain"),
    **{
        f"{family}-{version}": (
            pattern
            + _BY_FSF
            + _build_version_pattern(version.removesuffix(".0").replace(".", " ")),
            "copyleft",
        )
        for family, (pattern, versions) in _GNU.items()
        for version in versions
    },
    **{
        f"{family}-{major}.0": (
            rf"(?:cc|creative commons) (?:by|attribution){elements}(?: license)?{_build_version_pattern(major)}",
            terms,
        )
        for family, (elements, terms) in _CREATIVE_COMMONS.items()
        for major in "34"
    },
}

# Sentence identifier -> pattern. The wording comes from the licence texts.
SENTENCE_PATTERNS = {
    **{
        f"grant:{name}": f"{_GRANT} {pattern}"
        for name, (pattern, _) in _NAMED_LICENSES.items()
    },
    "copyright": r"copyright (?:c )?\d{4}",
    "all_rights_reserved": r"all rights reserved",
    "or_later": r"or (?:at your option )?(?:any later version|later)",
    "no_warranty": r"provided (?:by the .{1,60} )?as is|without any warranty|on an as is basis",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_permission": (
        r"permission to use copy modify and (?:or )?distribute this software for any purpose"
        r" with or without fee is hereby granted"
    ),
    "bsd_permission": (
        r"redistribution and use in source and binary forms with or without modification"
        r" are permitted"
    ),
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "unencumbered": r"this is free and unencumbered software",
    "public_domain": rf"{_NOT_NEGATED}(?:released|dedicated|placed) (?:in|into|to) the public domain",
}

_BSD = ("bsd_permission", "bsd_source", "bsd_binary")
_GNU_NAMES = [name for name in _NAMED_LICENSES if name.partition("-")[0] in _GNU]

# Order matters: a rule consumes its matched sentences, so it must precede rules matching a subset.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", (*_BSD, "bsd_advertising", "bsd_endorsement")
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", ("mit_permission", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_permission", "no_warranty")),
    LicenseRule("ISC", "permissive", ("isc_permission",)),
    LicenseRule("Unlicense", "public_domain", ("unencumbered", "public_domain")),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", (f"grant:{name}", "or_later"))
        for name in _GNU_NAMES
    ),
    *(
        LicenseRule(f"{name}-only", "copyleft", (f"grant:{name}",))
        for name in _GNU_NAMES
    ),
    *(
        LicenseRule(name, terms, (f"grant:{name}",))
        for name, (_, terms) in _NAMED_LICENSES.items()
        if name not in _GNU_NAMES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", ("public_domain",)),
    LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", ("all_rights_reserved",)),
)

# This sentence often precedes an open licence notice, in which case it is part of that notice.
PREAMBLE = "all_rights_reserved"
