"""Known license sentence patterns, and the rules that map sequences of them to licenses.

Patterns match normalized sentences: lowercase words and version numbers separated by single
spaces, with "licence" rewritten as "license", "©" as "copyright", and "v3" as "version 3".
"""

from typing import NamedTuple


class SentencePattern(NamedTuple):
    """A known sentence. Any text matching ``pattern`` contains a literal keyword from ``cues``."""

    name: str
    cues: str
    pattern: str


class LicenseRule(NamedTuple):
    """Maps consecutive ``sentences`` to a license and its ``category``. ``NAME?`` is optional."""

    license: str
    category: str
    sentences: str


# Ordered from most to least restrictive. A document gets the first category among its licenses.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "unrecognized",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

_GRANT_VERB_PATTERN = (
    "(?:licensed|released|distributed|published|available|provided|it|subject|governed)"
)
_LICENSED_UNDER_PATTERN = f"{_GRANT_VERB_PATTERN} (?:to you )?(?:under|to|by) (?:the |an? )?(?:terms of the )?"


def _named_license_pattern(name: str, keywords: str, title: str) -> SentencePattern:
    """Build a pattern for a "licensed under ``title``" statement or ``title`` as a heading."""
    statement = f"(?:{_LICENSED_UNDER_PATTERN}|license (?:identifier )?){title}"
    return SentencePattern(
        name,
        keywords,
        f"{statement}|(?<=^ )(?:the )?{title}(?: license)?(?<=license|\\d) $",
    )


def _gnu_pattern(name: str, prefix: str, variant: str, version: str) -> SentencePattern:
    title = f"(?:gnu )?(?:{variant}general public license|{prefix}gpl)"
    filler = f"(?: {prefix}gpl| license| as published by the free software foundation| either)"
    return _named_license_pattern(
        name, "gpl general", f"{title}{filler}{{0,4}} (?:version )?{version}"
    )


def _creative_commons_pattern(name: str, *terms: str) -> SentencePattern:
    long_forms = {
        "nc": "non ?commercial",
        "nd": "no ?deriv[a-z]*",
        "sa": "share ?alike",
    }
    title = "(?:cc by|creative commons attribution)"
    title += "".join(f" (?:{term}|{long_forms[term]})" for term in terms)
    any_term = "|".join(
        f"{term} |{long_form}" for term, long_form in long_forms.items()
    )
    return _named_license_pattern(name, "cc commons", f"{title}(?! (?:{any_term}))")


# Sentences from the license texts and their standard notices.
SENTENCES = (
    SentencePattern(
        "COPYRIGHT", "copyright ©", r"copyright (?:c |copyright )?(?:19|20)\d\d"
    ),
    SentencePattern("RIGHTS_RESERVED", "reserved", "all rights reserved"),
    SentencePattern(
        "NO_COPYING", "prohibited", "unauthori[sz]ed copying .{0,120}prohibited"
    ),
    _named_license_pattern("MIT_NAMED", "licen under", "mit"),
    SentencePattern(
        "MIT_GRANT", "permission", "permission is hereby granted free of charge to any"
    ),
    SentencePattern(
        "MIT_NOTICE",
        "permission",
        "this permission notice shall be included in all copies",
    ),
    SentencePattern(
        "ISC_GRANT",
        "permission",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with",
    ),
    SentencePattern("AS_IS", "provided", "software is provided (?:by .{1,100})?as is"),
    _named_license_pattern(
        "BSD2_NAMED", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"
    ),
    _named_license_pattern(
        "BSD3_NAMED", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"
    ),
    SentencePattern(
        "BSD_GRANT",
        "redistribution",
        "redistribution and use in source and binary forms",
    ),
    SentencePattern(
        "BSD_SOURCE", "redistribution", "redistributions of source code must retain"
    ),
    SentencePattern(
        "BSD_BINARY", "redistribution", "redistributions in binary form must reproduce"
    ),
    SentencePattern(
        "BSD_ADVERTISING",
        "advertising",
        "all advertising materials mentioning features",
    ),
    SentencePattern("BSD_ENDORSE", "endorse", "be used to endorse or promote products"),
    _named_license_pattern(
        "APACHE2_NAMED",
        "apache",
        r"apache (?:software )?(?:license )?(?:version )?2(?:\.0)?",
    ),
    _named_license_pattern(
        "MPL2_NAMED",
        "mozilla mpl",
        r"(?:mozilla public license|mpl) (?:version )?2(?:\.0)?",
    ),
    _named_license_pattern(
        "EPL2_NAMED",
        "eclipse epl",
        r"(?:eclipse public license|epl) (?:version )?2(?:\.0)?",
    ),
    _gnu_pattern("AGPL3_NAMED", "a", "affero ", r"3(?:\.0)?"),
    _gnu_pattern("LGPL21_NAMED", "l", "(?:lesser|library) ", r"2\.1"),
    _gnu_pattern("LGPL3_NAMED", "l", "lesser ", r"3(?:\.0)?"),
    _gnu_pattern("GPL2_NAMED", "", "", r"2(?:\.0)?"),
    _gnu_pattern("GPL3_NAMED", "", "", r"3(?:\.0)?"),
    SentencePattern(
        "OR_LATER", "later", r"(?<=\d |license )or (?:at your option )?(?:any )?later"
    ),
    _creative_commons_pattern("CC_BY_NAMED"),
    _creative_commons_pattern("CC_BY_SA_NAMED", "sa"),
    _creative_commons_pattern("CC_BY_ND_NAMED", "nd"),
    _creative_commons_pattern("CC_BY_NC_NAMED", "nc"),
    _creative_commons_pattern("CC_BY_NC_SA_NAMED", "nc", "sa"),
    _creative_commons_pattern("CC_BY_NC_ND_NAMED", "nc", "nd"),
    _named_license_pattern(
        "CC0_NAMED", "cc commons", "(?:cc0|creative commons (?:zero|cc0))"
    ),
    SentencePattern(
        "UNLICENSE_GRANT", "unencumbered", "this is free and unencumbered software"
    ),
    SentencePattern(
        "PUBLIC_DOMAIN",
        "domain",
        "(?:released into|dedicated to|placed in) the public domain",
    ),
)
# Fallback for sentences that mention a license but match no known pattern.
UNKNOWN = SentencePattern(
    "UNKNOWN",
    "licen",
    f"licensed under|spdx license|{_LICENSED_UNDER_PATTERN}.{{0,80}}license",
)

# Rules are applied in this order, and each consumes the sentences it matches. A license that
# grants rights also consumes a directly preceding "all rights reserved", which is then boilerplate.
_OPEN_LICENSES = (
    (
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSE",
    ),
    ("BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE"),
    ("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    ("BSD-3-Clause", "permissive", "BSD3_NAMED"),
    ("BSD-2-Clause", "permissive", "BSD2_NAMED"),
    ("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    ("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    ("MIT", "permissive", "MIT_NAMED"),
    ("ISC", "permissive", "ISC_GRANT"),
    ("Apache-2.0", "permissive", "APACHE2_NAMED"),
    ("MPL-2.0", "weak_copyleft", "MPL2_NAMED"),
    ("EPL-2.0", "weak_copyleft", "EPL2_NAMED"),
    ("LGPL-2.1-or-later", "weak_copyleft", "LGPL21_NAMED OR_LATER"),
    ("LGPL-2.1-only", "weak_copyleft", "LGPL21_NAMED"),
    ("LGPL-3.0-or-later", "weak_copyleft", "LGPL3_NAMED OR_LATER"),
    ("LGPL-3.0-only", "weak_copyleft", "LGPL3_NAMED"),
    ("AGPL-3.0-or-later", "copyleft", "AGPL3_NAMED OR_LATER"),
    ("AGPL-3.0-only", "copyleft", "AGPL3_NAMED"),
    ("GPL-2.0-or-later", "copyleft", "GPL2_NAMED OR_LATER"),
    ("GPL-2.0-only", "copyleft", "GPL2_NAMED"),
    ("GPL-3.0-or-later", "copyleft", "GPL3_NAMED OR_LATER"),
    ("GPL-3.0-only", "copyleft", "GPL3_NAMED"),
    ("CC-BY-NC-ND", "non_commercial", "CC_BY_NC_ND_NAMED"),
    ("CC-BY-NC-SA", "non_commercial", "CC_BY_NC_SA_NAMED"),
    ("CC-BY-NC", "non_commercial", "CC_BY_NC_NAMED"),
    ("CC-BY-ND", "no_derivatives", "CC_BY_ND_NAMED"),
    ("CC-BY-SA", "copyleft", "CC_BY_SA_NAMED"),
    ("CC-BY", "permissive", "CC_BY_NAMED"),
    ("CC0-1.0", "public_domain", "CC0_NAMED"),
    ("Unlicense", "public_domain", "UNLICENSE_GRANT PUBLIC_DOMAIN?"),
    ("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
)
RULES = (
    *(
        LicenseRule(name, category, f"RIGHTS_RESERVED? {sentences}")
        for name, category, sentences in _OPEN_LICENSES
    ),
    LicenseRule("Proprietary", "proprietary", "RIGHTS_RESERVED? NO_COPYING"),
    LicenseRule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"),
    LicenseRule("Unrecognized", "unrecognized", "BSD_GRANT"),
    LicenseRule("Unrecognized", "unrecognized", "MIT_GRANT"),
    LicenseRule("Unrecognized", "unrecognized", "UNKNOWN"),
)
