"""Regex signatures for license detection.

Patterns run against normalized text (lowercased words joined by single spaces) and always match
whole words. For example, "CC BY-NC 4.0" is normalized to "cc by nc 4 0". Labels are lowercased SPDX
identifiers where available. Except for plain phrases, Unicode spaces and punctuation also count as
word boundaries, as do transitions to or from scripts that are written without spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

# Word characters for boundary checks: digits and Latin, Greek and Cyrillic letters, including diacritics.
WORD_CHARACTERS = r"a-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u052f\u1e00-\u1fff"
# Separators allowed between words: spaces, punctuation and symbols, including CJK and full-width forms.
_WORD_SEPARATOR = r"(?:[ \u0080-\u00bf\u2000-\u2bff\u3000-\u303f\u30fb\ufeff\uff01-\uff0f\uff1a-\uff20]+)"


class Priority(IntEnum):
    """Precedence of a match. When two matches overlap, the one with the higher priority is kept."""

    PHRASE = 0
    NAME = 1
    VERSION = 2
    WORDING = 3
    DENIAL = 4


class Signature(NamedTuple):
    """A ``pattern`` whose matches indicate the license ``label``. Without a label, it only suppresses other matches."""

    label: str | None
    priority: Priority
    pattern: str

    def loose(self) -> str:
        """Return the regex without word boundaries. Except for plain phrases, it also accepts "licence".

        Skipping the boundary check at every character makes this a much cheaper prefilter than ``regex``.
        """
        if self.priority == Priority.PHRASE:
            return self.pattern
        return self.pattern.replace("license", "licen[sc]e").replace(
            " ", _WORD_SEPARATOR
        )

    def regex(self) -> str:
        """Return the ``loose`` regex, restricted to whole-word matches."""
        if self.priority == Priority.PHRASE:
            return f"(?<= )(?:{self.loose()})(?= )"
        return f"(?<![{WORD_CHARACTERS}])(?:{self.loose()})(?![{WORD_CHARACTERS}])"

    def keywords(self) -> list[str]:
        """Return up to two of the longest words required in every match, used to skip texts that lack them."""
        collapsed_pattern, n_groups = self.pattern, 1
        while n_groups:
            collapsed_pattern, n_groups = re.subn(r"\([^()]*\)", "*", collapsed_pattern)
        required_words = (
            []
            if "|" in collapsed_pattern
            else re.findall(r"(?<![^ ])[a-z0-9]+(?= (?![?+{])|$)", collapsed_pattern)
        )
        return sorted(required_words, key=len, reverse=True)[:2]


# Plain phrases that are always reported, regardless of overlapping matches.
_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Versioned licenses as (label, versions, name patterns that may precede a version).
_LICENSE_FAMILIES = [
    ("gpl", "1.0 2.0 3.0", ["general public license", "gnu public license", "gpl"]),
    (
        "lgpl",
        "2.0 2.1 3.0",
        ["(?:lesser|library) general public license", "lesser gpl", "lgpl"],
    ),
    ("agpl", "1.0 3.0", ["affero general public license", "affero gpl", "agpl"]),
    ("gfdl", "1.1 1.2 1.3", ["free documentation license", "gfdl"]),
    (
        "apache",
        "1.0 1.1 2.0",
        ["apache license", "apache software license", "apache org licenses license"],
    ),
    ("mpl", "1.0 1.1 2.0", ["mozilla public license", "mozilla org mpl"]),
    ("epl", "1.0 2.0", ["eclipse public license", "eclipse org legal epl"]),
    ("eupl", "1.0 1.1 1.2", ["european union public license", "eupl"]),
    ("cddl", "1.0 1.1", ["common development and distribution license", "cddl"]),
    ("artistic", "1.0 2.0", ["perl artistic license", "under the artistic license"]),
    ("afl", "2.0 2.1 3.0", ["academic free license"]),
    ("osl", "2.0 2.1 3.0", ["open software license"]),
    ("ecl", "1.0 2.0", ["educational community license"]),
    ("apsl", "1.0 2.0", ["apple public source license"]),
    ("lppl", "1.2 1.3c", ["latex project public license"]),
    ("ofl", "1.0 1.1", ["open font license", "sil ofl"]),
    ("zpl", "2.0 2.1", ["zope public license"]),
    ("cecill", "1.1 2.0 2.1", ["cecill license", "license cecill"]),
    ("ogl-uk", "1.0 2.0 3.0", ["open government license"]),
    ("mulanpsl", "1.0 2.0", ["mulan permissive software license", "mulan psl"]),
    ("php", "3.0 3.01", ["php license"]),
]

# Ambiguous identifiers (also ordinary words or other abbreviations) that only match when followed by a version.
_IDENTIFIERS = "apache mpl epl afl osl ecl apsl lppl ofl zpl artistic".split()

# Creative Commons licenses: each abbreviation mapped to the pattern for its full name.
_NONCOMMERCIAL = "(?:non ?commercial)"
_SHARE_ALIKE = "(?:share ?alike)"
_NO_DERIVATIVES = "(?:no ?deriv(?:ative)?s?(?: works)?)"
_CREATIVE_COMMONS = {
    "by": "attribution",
    "by sa": f"attribution {_SHARE_ALIKE}",
    "by nd": f"attribution {_NO_DERIVATIVES}",
    "by nc": f"attribution {_NONCOMMERCIAL}",
    "by nc sa": f"attribution {_NONCOMMERCIAL} {_SHARE_ALIKE}",
    "by nc nd": f"attribution {_NONCOMMERCIAL} {_NO_DERIVATIVES}",
}

# Licenses and usage terms that are matched by name alone.
_LICENSE_NAMES = {
    "mit": [
        "mit license",
        "mit licensed",
        "license identifier mit",
        "licenses mit",
        "licensed under (?:the )?mit",
        "expat license",
    ],
    "mit-0": ["mit no attribution(?: license)?", "license identifier mit 0"],
    "x11": ["x11 license"],
    "bsd": ["bsd license", "bsd licensed", "bsd (?:style|like) license"],
    "bsd-2-clause": [
        "bsd (?:2|two) clause",
        "(?:2|two) clause bsd(?: license)?",
        "simplified bsd license",
        "freebsd license",
    ],
    "bsd-3-clause": [
        "bsd (?:3|three) clause",
        "(?:3|three) clause bsd(?: license)?",
        "(?:new|modified|revised) bsd license",
    ],
    "bsd-4-clause": [
        "bsd (?:4|four) clause",
        "(?:4|four) clause bsd(?: license)?",
        "(?:original|old) bsd license",
    ],
    "0bsd": ["0bsd", "bsd zero clause", "zero clause bsd(?: license)?"],
    "isc": ["isc license", "license identifier isc"],
    "zlib": ["zlib license", "zlib libpng license", "license identifier zlib"],
    "bsl-1.0": ["boost software license", "license identifier bsl 1 0"],
    "unlicense": ["the unlicense", "unlicense org", "license identifier unlicense"],
    "wtfpl": ["wtfpl"],
    "beerware": ["beerware", "beer ware license"],
    "psf-2.0": ["python software foundation license", "psf license"],
    "postgresql": ["postgresql license"],
    "openssl": ["openssl license"],
    "ruby": ["ruby license"],
    "vim": ["vim license"],
    "ncsa": ["ncsa open source license"],
    "upl-1.0": ["universal permissive license"],
    "blueoak-1.0.0": ["blue oak model license"],
    "ms-pl": ["microsoft public license", "license identifier ms pl"],
    "ms-rl": ["microsoft reciprocal license", "license identifier ms rl"],
    "cpl-1.0": ["common public license"],
    "cpal-1.0": ["common public attribution license"],
    "ipl-1.0": ["ibm public license"],
    "qpl-1.0": ["q public license"],
    "spl-1.0": ["sun public license"],
    "npl": ["netscape public license"],
    "sleepycat": ["sleepycat license"],
    "w3c": ["w3c (?:software and document|software|document) (?:notice and )?license"],
    "unicode": ["unicode license", "unicode inc license agreement"],
    "sspl-1.0": ["server side public license", "sspl"],
    "busl-1.1": ["business source license", "busl 1 1"],
    "elastic-2.0": ["elastic license"],
    "commons-clause": ["commons clause"],
    "polyform-noncommercial": ["polyform noncommercial"],
    "hippocratic": ["hippocratic license"],
    "openrail": ["openrail", "open rail m", "responsible ai license"],
    "odbl-1.0": ["open database license", "odbl"],
    "odc-by-1.0": ["open data commons attribution", "odc by"],
    "pddl-1.0": ["public domain dedication and license", "odc pddl"],
    "cdla-permissive": [
        "community data license agreement permissive",
        "cdla permissive",
    ],
    "cdla-sharing": ["community data license agreement sharing", "cdla sharing"],
    "etalab-2.0": ["license ouverte", "etalab 2 0"],
    "dl-de": ["datenlizenz deutschland"],
    "lal": ["free art license", "license art libre"],
    "cc0-1.0": ["cc0", "cc zero", "creative commons zero", "publicdomain zero"],
    "public-domain": [
        "(?:released|placed|put) (?:in|into) the public domain",
        "dedicated to the public domain",
        "this (?:work|file|text|image|code) is in the public domain",
        "public domain mark",
        "publicdomain mark",
    ],
    "reserved": [
        "alle rechte vorbehalten",
        "tous droits (?:réservés|reserves)",
        "todos los derechos reservados",
        "todos os direitos reservados",
        "tutti i diritti riservati",
        "alle rechten voorbehouden",
    ],
    "proprietary": [
        "proprietary and confidential",
        "confidential and proprietary",
        "end user license agreement",
    ],
    "noncommercial": [
        f"for {_NONCOMMERCIAL} (?:use|purposes) only",
        "not for commercial use",
        "for personal use only",
    ],
    "no-ai-training": [
        "(?:may|must) not be used (?:to train|for training) (?:ai|artificial intelligence|machine learning)",
        "including (?:those|rights) for text and data mining",
    ],
}

# Excerpts from the license texts.
_LICENSE_TEXT_PATTERNS = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy",
        "this permission notice shall be included in all copies or substantial portions",
    ],
    "isc": [
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted"
    ],
    "bsd-3-clause": [
        "may be used to endorse or promote products derived from this software"
    ],
    "bsd-4-clause": [
        "all advertising materials mentioning features or use of this software must display"
    ],
    "zlib": ["the origin of this software must not be misrepresented"],
    "bsl-1.0": [
        "to any person or organization obtaining a copy of the software and accompanying documentation"
    ],
    "unlicense": [
        "this is free and unencumbered software released into the public domain"
    ],
    "apache-2.0": [
        "licensed to the apache software foundation asf under one or more contributor license agreements"
    ],
    "mpl-2.0": ["if a copy of the mpl was not distributed with this file"],
    "gfdl": ["with no invariant sections no front cover texts"],
    "fsfap": [
        "copying and distribution of this file with or without modification are permitted in any medium"
    ],
    "artistic": ["under the same terms as perl itself"],
    "json": ["the software shall be used for good not evil"],
    "beerware": ["you think this stuff is worth it you can buy me a beer"],
    "cc0-1.0": ["has waived all copyright and related or (?:neighbou?ring) rights"],
    "reserved": [
        "no part of this (?:publication|book|work|document|website) may be reproduced"
    ],
    "proprietary": [
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited"
    ],
}

# Statements that a license does not apply. Each overlaps the start of the license name, suppressing that match.
_LICENSE_REFERENCE = "(?:the terms of )?(?:the |an? )?(?:gnu )?[a-z0-9]+"
_NEGATION_PATTERNS = [
    f"not (?:licensed|released|distributed|available) under {_LICENSE_REFERENCE}",
    f"no longer (?:licensed|released|distributed|available) under {_LICENSE_REFERENCE}",
    f"not (?:covered by|subject to|compatible with) {_LICENSE_REFERENCE}",
    f"incompatible with {_LICENSE_REFERENCE}",
]


def _version_pattern(version: str) -> str:
    """Build a regex for ``version`` after a license name. A trailing ".0" is optional unless another digit follows."""
    major, minor = version.split(".")
    number_pattern = (
        f"{major}(?: 0|(?! (?:[0-9]|01)(?![a-z0-9])))"
        if minor == "0"
        else f"{major} {minor}"
    )
    return f"(?:(?:as published by the free software foundation )?(?:either )?(?:version |ver |v ?)?{number_pattern})"


def _build_versioned_signatures(
    label: str, versions: str, names: list[str]
) -> Iterator[Signature]:
    yield from (Signature(label, Priority.NAME, name) for name in names)
    for version in versions.split():
        patterns = [f"{name} {_version_pattern(version)}" for name in names]
        if label in _IDENTIFIERS:
            patterns.append(f"{label} {version.replace('.', ' ')}")
        if label.endswith("gpl"):
            major, minor = version.split(".")
            patterns.append(
                f"{label}v{major}" if minor == "0" else f"{label}v{major} {minor}"
            )
        yield from (
            Signature(f"{label}-{version}", Priority.VERSION, pattern)
            for pattern in patterns
        )


def _build_signatures() -> Iterator[Signature]:
    yield from (
        Signature(None, Priority.DENIAL, pattern) for pattern in _NEGATION_PATTERNS
    )
    for patterns_by_label, priority in (
        (_LICENSE_TEXT_PATTERNS, Priority.WORDING),
        (_LICENSE_NAMES, Priority.NAME),
    ):
        yield from (
            Signature(label, priority, pattern)
            for label, patterns in patterns_by_label.items()
            for pattern in patterns
        )
    for family in _LICENSE_FAMILIES:
        yield from _build_versioned_signatures(*family)
    for abbreviation, full_name in _CREATIVE_COMMONS.items():
        names = [
            f"cc {abbreviation}",
            f"creativecommons org licenses {abbreviation}",
            f"creative commons {full_name}",
        ]
        yield from _build_versioned_signatures(
            f"cc {abbreviation}".replace(" ", "-"), "1.0 2.0 2.5 3.0 4.0", names
        )
    yield from (
        Signature(label, Priority.PHRASE, pattern)
        for label, pattern in _PHRASES.items()
    )


SIGNATURES = tuple(_build_signatures())
