"""Sentence patterns for public licenses and their notices, and the rules that map sentence sequences to licenses.

Patterns match normalized text: lowercase, American spelling, and punctuation replaced by single spaces.
``...`` is a wildcard for a few arbitrary words, such as the name of a copyright holder.
"""

from typing import NamedTuple

# Ordered from least to most restrictive. A document gets the category of its most restrictive license.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class License(NamedTuple):
    """A license's category (``terms``) and a regex for the names that notices use for it (``names``)."""

    terms: str
    names: str


class LicenseRule(NamedTuple):
    """The sequence of sentence ids that identifies a license. Ids ending in ``?`` are optional."""

    license: str
    sentences: str


def _gnu_pattern(title: str, abbreviation: str, version: str) -> str:
    return f"(?:gnu )?(?:{title} public license(?: {abbreviation})?|{abbreviation})(?: version | v|v| ){version}(?: only| or later)?"


def _creative_commons_pattern(short_suffix: str, long_suffix: str) -> str:
    return f"(?:cc by{short_suffix}|creative commons attribution{long_suffix})(?: [1-4] [05])?(?: international| unported)?"


# Keyed by SPDX identifier. Creative Commons versions are not distinguished, nor are GNU "only" and "or later" variants.
LICENSES = {
    "CC0-1.0": License(
        "public-domain", "(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?"
    ),
    "Unlicense": License("public-domain", "unlicense"),
    "MIT": License("permissive", "mit|expat"),
    "ISC": License("permissive", "isc"),
    "BSD-2-Clause": License("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": License(
        "permissive", "bsd 3 clause|3 clause bsd|new bsd|modified bsd"
    ),
    "Apache-2.0": License(
        "permissive", "apache(?: software)?(?: license)?(?: version | v| )2(?: 0)?"
    ),
    "CC-BY": License("permissive", _creative_commons_pattern("", "")),
    "MPL-2.0": License(
        "weak-copyleft", "(?:mozilla public license|mpl)(?: version | v | v| )2(?: 0)?"
    ),
    "LGPL-2.1": License("weak-copyleft", _gnu_pattern("lesser general", "lgpl", "2 1")),
    "LGPL-3.0": License(
        "weak-copyleft", _gnu_pattern("lesser general", "lgpl", "3(?: 0)?")
    ),
    "GPL-2.0": License("copyleft", _gnu_pattern("general", "gpl", "2(?: 0)?")),
    "GPL-3.0": License("copyleft", _gnu_pattern("general", "gpl", "3(?: 0)?")),
    "AGPL-3.0": License("copyleft", _gnu_pattern("affero general", "agpl", "3(?: 0)?")),
    "CC-BY-SA": License("copyleft", _creative_commons_pattern(" sa", " share ?alike")),
    "CC-BY-ND": License(
        "restricted", _creative_commons_pattern(" nd", " no ?deriv(?:ative)?s")
    ),
    "CC-BY-NC": License(
        "restricted", _creative_commons_pattern(" nc", " non ?commercial")
    ),
    "CC-BY-NC-SA": License(
        "restricted",
        _creative_commons_pattern(" nc sa", " non ?commercial share ?alike"),
    ),
    "CC-BY-NC-ND": License(
        "restricted",
        _creative_commons_pattern(" nc nd", " non ?commercial no ?deriv(?:ative)?s"),
    ),
    "LicenseRef-Proprietary": License("proprietary", "proprietary|commercial"),
}

_NOTICE_PATTERN = (
    "(?:(?:... (?:is|are) )?(?:licensed|released|distributed|published|provided|(?:made )?available) under"
    "(?: the terms of)?(?: the| an?)?|spdx license identifier|license) (?:{names})(?: license)?(?: the license)?"
)
_GNU_GRANT_PATTERN = (
    "... is free software you can redistribute it and or modify it under the terms of the gnu {title} public license "
    "as published by the free software foundation (?:either )?version {version}(?: of the license)?"
    "(?: or at your option any later version)?"
)

# Maps sentence ids to patterns based on the published license texts. The first matching pattern takes precedence.
SENTENCE_PATTERNS = {
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of ... to deal in the software "
        "without restriction including without limitation the rights to use copy modify merge publish distribute "
        "sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do "
        "so subject to the following conditions"
    ),
    "mit-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software"
    ),
    "mit-as-is": "the software is provided as is without warranty of any kind express or implied ... noninfringement",
    "mit-liability": "in no event shall ... be liable for any claim damages or other liability ... in the software",
    "isc-grant": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ),
    "bsd-source": "redistributions of source code must retain the above copyright notice ... following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice ... with the distribution",
    "bsd-endorsement": "neither the name of ... may be used to endorse or promote products ... written permission",
    "bsd-as-is": "this software is provided by ... as is and any express or implied warranties ... are disclaimed",
    "apache-grant": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
        "with the license"
    ),
    "apache-copy": "you may obtain a copy of the license at(?: https? www apache org licenses license 2 0)?",
    "apache-as-is": "unless required by applicable law or agreed to in writing ... either express or implied",
    "apache-see": "see the license for the specific language governing permissions and limitations under the license",
    "mpl-grant": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-copy": "if a copy of the mpl was not distributed with this file you can obtain one at ... mpl 2 0",
    "gpl2-grant": _GNU_GRANT_PATTERN.format(title="general", version="2"),
    "gpl3-grant": _GNU_GRANT_PATTERN.format(title="general", version="3"),
    "lgpl2-grant": _GNU_GRANT_PATTERN.format(title="lesser general", version="2 1"),
    "lgpl3-grant": _GNU_GRANT_PATTERN.format(title="lesser general", version="3"),
    "agpl3-grant": _GNU_GRANT_PATTERN.format(title="affero general", version="3"),
    "gnu-as-is": "... is distributed in the hope that it will be useful but without any warranty ... purpose",
    "gnu-copy": "you should have received a copy of the gnu ... public license along with ...",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    **{
        f"names-{name}": _NOTICE_PATTERN.format(names=entry.names)
        for name, entry in LICENSES.items()
    },
    "rights-reserved": "(?:copyright ... )?all rights reserved",
    "copyright": r"copyright (?:c |copyright )?\d{4}[^\n]*",
    "link": r"https? [^\n]*",
}

# Rules apply in order and consume the sentences they match, so longer variants of a license must come first.
LICENSE_RULES = (
    LicenseRule("MIT", "mit-grant mit-notice mit-as-is? mit-liability?"),
    LicenseRule("ISC", "isc-grant"),
    LicenseRule(
        "BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorsement bsd-as-is?"
    ),
    LicenseRule("BSD-2-Clause", "bsd-grant bsd-source bsd-binary bsd-as-is"),
    LicenseRule(
        "Apache-2.0", "apache-grant apache-copy? link? apache-as-is? apache-see?"
    ),
    LicenseRule("MPL-2.0", "mpl-grant mpl-copy?"),
    LicenseRule("GPL-2.0", "gpl2-grant gnu-as-is? gnu-copy?"),
    LicenseRule("GPL-3.0", "gpl3-grant gnu-as-is? gnu-copy?"),
    LicenseRule("LGPL-2.1", "lgpl2-grant gnu-as-is? gnu-copy?"),
    LicenseRule("LGPL-3.0", "lgpl3-grant gnu-as-is? gnu-copy?"),
    LicenseRule("AGPL-3.0", "agpl3-grant gnu-as-is? gnu-copy?"),
    LicenseRule("Unlicense", "unlicense-grant"),
    *(LicenseRule(name, f"names-{name}") for name in LICENSES),
)

# Open licenses often start with "all rights reserved", so this rule applies only when no other rule matches.
FALLBACK_RULE = LicenseRule("LicenseRef-Proprietary", "rights-reserved")

# Prefilter: every known sentence contains one of these keywords, so sentences without any are ignored.
LEGAL_KEYWORDS_PATTERN = r"licen[sc]|copyright|©|rights|permission|warrant|liable|distribut|unencumbered|(?:ed|available)\W+under"
