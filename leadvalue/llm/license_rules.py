"""Sentence patterns for the licence scanner, and the rules that map sentence sequences to licences.

Sentence patterns are regular expressions over normalised text: lower-case words and version numbers separated by
single spaces, "licence" spelled "license", and "v2" or "version 2.0" reduced to "2". The patterns are taken from the
standard licence notices. Licences are named by their SPDX identifiers where they have one.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that matches when its sentences appear consecutively and in order; ``?`` marks an optional sentence."""

    license: str
    usage: str
    sentences: str


# Usage categories, ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "unmarked",
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "reserved",
)

# A sentence with none of these substrings is ordinary text, unless it matches a known licence sentence.
LEGAL_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "redistribut",
    "public domain",
    "warrant",
)
# Prefilter: a text with none of these substrings has no licence notice and is not split into sentences.
NOTICE_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "reserved",
        "redistribut",
        "domain",
        "warrant",
        "permission",
    ),
    *(
        "commons",
        "gpl",
        "released",
        "distributed",
        "published",
        "available",
        "provided",
    ),
)

_GRANT_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available|provided|modify it) under|spdx license identifier|license)"
    "(?: the terms of)?(?: the| an| a)?"
)
_FSF_PATTERN = "(?: as published by the free software foundation)?(?: either)?"
_CC_PATTERN = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_SA = "(?:sa|share ?alike)"

# Licences that a single sentence can grant by name, as (identifier, usage category, name pattern).
_NAMED_LICENSES = [
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    ("Apache-2.0", "permissive", "apache(?: software)?(?: license)? 2"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl) 1"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) 2"),
    ("EPL-2.0", "copyleft", "(?:eclipse public license|epl) 2"),
    *(
        (
            f"GPL-{n}.0",
            "copyleft",
            f"(?:gnu )?(?:general public license|gpl){_FSF_PATTERN} {n}",
        )
        for n in (2, 3)
    ),
    (
        "LGPL-2.1",
        "copyleft",
        rf"(?:gnu )?(?:lesser general public license|lgpl){_FSF_PATTERN} 2\.1",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        f"(?:gnu )?(?:lesser general public license|lgpl){_FSF_PATTERN} 3",
    ),
    (
        "AGPL-3.0",
        "copyleft",
        f"(?:gnu )?(?:affero general public license|agpl){_FSF_PATTERN} 3",
    ),
    ("GFDL-1.3", "copyleft", r"(?:gnu )?(?:free documentation license|gfdl) 1\.3"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", "unlicense"),
    *(
        (f"CC-BY{suffix}-{n}.0", usage, f"{_CC_PATTERN}{pattern}(?: license)? {n}")
        for suffix, usage, pattern in [
            ("", "permissive", ""),
            ("-SA", "copyleft", f" {_SA}"),
            ("-NC", "restricted", f" {_NC}"),
            ("-ND", "restricted", f" {_ND}"),
            ("-NC-SA", "restricted", f" {_NC} {_SA}"),
            ("-NC-ND", "restricted", f" {_NC} {_ND}"),
        ]
        for n in (3, 4)
    ),
]

SENTENCES = {
    "copyright": r"copyright(?: c| copyright)? \d{4}",
    "rights_reserved": "all rights reserved",
    "public_domain": "(?:released into|dedicated to|placed in|work is in) the public domain",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "isc_as_is": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "bsd_as_is": "this software is provided by .{1,120}? as is and any express(?:ed)? or implied warranties",
    "mpl_subject": "this source code form is subject to the terms of the mozilla public license 2",
    "unlicense_freedom": "anyone is free to copy modify publish use compile sell or distribute this software",
    **{
        f"grant_{name}": f"{_GRANT_PATTERN} {pattern}"
        for name, _, pattern in _NAMED_LICENSES
    },
}

# Rules consume the sentences they match, so a longer rule must precede any rule that matches part of it.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement bsd_as_is?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary bsd_as_is"
    ),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice mit_as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_permission mit_as_is"),
    LicenseRule("ISC", "permissive", "isc_permission isc_as_is"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_subject"),
    LicenseRule("Unlicense", "public_domain", "public_domain unlicense_freedom"),
    *(LicenseRule(name, usage, f"grant_{name}") for name, usage, _ in _NAMED_LICENSES),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)
# Notices often start with these sentences, which then match as part of the licence, not as All-Rights-Reserved.
PREAMBLE = "copyright rights_reserved"
