"""Built-in licence templates, written in the markup documented in ``token_automata``."""

from typing import NamedTuple


class Template(NamedTuple):
    """A markup pattern, the licence ``label`` it identifies and the ``kind`` of match."""

    label: str
    kind: str
    markup: str


PHRASE = "phrase"
NOTICE = "notice"
FULL_TEXT = "text"


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


_HOLDER = '<<var;name="holder">>'
_LICENSE = _one_of("license", "licence")
_SOFTWARE = _one_of("software", "materials")
_COPYRIGHT = _optional(f"Copyright {_HOLDER}")
_LICENSED_UNDER = (
    f"{_one_of('licensed', 'licenced', 'released', 'distributed', 'published', 'available')} "
    f"under {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
)

# Bare mentions, which refer to a licence but do not imply that it applies.
PHRASES = (
    Template("cc-by", PHRASE, "cc by"),
    Template("gpl", PHRASE, "general public license"),
    Template("reserved", PHRASE, "all rights reserved"),
)


def _version_markup(major: int) -> str:
    return _one_of(
        f"version {major}", f"v {major}", f"v{major}", f"{major}"
    ) + _optional("0")


def _gnu_name_variants(variant: str, acronym: str, major: int) -> list[str]:
    publisher = _optional(
        f"as published by the Free Software Foundation {_optional('either')}"
    )
    return [
        f"GNU {variant} General Public {_LICENSE} {publisher} {_version_markup(major)}",
        f"{_optional('GNU')} {acronym} {_version_markup(major)}",
        f"{_optional('GNU')} {acronym}v{major}",
    ]


# Licence name variants used in notices, keyed by lowercase SPDX identifier.
_LICENSE_NAMES = {
    "agpl-3.0": _gnu_name_variants("Affero", "AGPL", 3),
    "apache-2.0": [
        f"Apache {_optional('Software')} {_optional(_LICENSE)} {_version_markup(2)}"
    ],
    "bsd-2-clause": [_one_of("BSD 2-Clause", "2-Clause BSD", "Simplified BSD")],
    "bsd-3-clause": [
        _one_of("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD")
    ],
    "cc0-1.0": [_one_of("CC0", "Creative Commons CC0", "Creative Commons Zero")],
    "gpl-2.0": _gnu_name_variants("", "GPL", 2),
    "gpl-3.0": _gnu_name_variants("", "GPL", 3),
    "isc": [f"ISC {_LICENSE}"],
    "lgpl-3.0": _gnu_name_variants("Lesser", "LGPL", 3),
    "mit": [f"{_one_of('MIT', 'Expat')} {_LICENSE}"],
    "mpl-2.0": [
        f"Mozilla Public {_LICENSE} {_version_markup(2)}",
        f"MPL {_version_markup(2)}",
    ],
    "unlicense": ["Unlicense"],
}

# Creative Commons licence conditions and their six combinations.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": _one_of("NonCommercial", "Non-Commercial"),
    "nd": _one_of("NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": _one_of("ShareAlike", "Share Alike"),
}
_LICENSE_NAMES |= {
    f"cc-{code}-{version}": [
        f"{_one_of('CC', 'Creative Commons')} {code} {version}",
        f"Creative Commons {' '.join(_CC_CONDITIONS[part] for part in code.split('-'))} {version}",
    ]
    for code in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    for version in ("3.0", "4.0")
}

NOTICES = (
    *(
        Template(label, NOTICE, f"{_LICENSED_UNDER} {name}")
        for label in _LICENSE_NAMES
        for name in _LICENSE_NAMES[label]
    ),
    *(
        Template(label, NOTICE, f"SPDX-License-Identifier: {label}")
        for label in _LICENSE_NAMES
    ),
    Template(
        "mpl-2.0", NOTICE, f"subject to the terms of the {_LICENSE_NAMES['mpl-2.0'][0]}"
    ),
    Template(
        "unlicense",
        NOTICE,
        "free and unencumbered software released into the public domain",
    ),
)

# Full published texts of the short permissive licences.
_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy
of this {_SOFTWARE} and associated documentation files (the "{_SOFTWARE}"), to deal in the
{_SOFTWARE} without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the {_SOFTWARE}, and to permit persons
to whom the {_SOFTWARE} {_one_of("is", "are")} furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice
{_optional("(including the next paragraph)")} shall be included in all copies or substantial
portions of the {_SOFTWARE}. The {_SOFTWARE} {_one_of("is", "are")} provided "as is", without
warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and
{_one_of("noninfringement", "non-infringement")}. In no event shall {_HOLDER} be liable for any
claim, damages or other liability, whether in an action of contract, tort or otherwise, arising
from, out of or in connection with the {_SOFTWARE} or the use or other dealings in the
{_SOFTWARE}."""

_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, and {_optional("or")} distribute this
software for any purpose with or without fee is hereby granted, provided that the above copyright
notice and this permission notice appear in all copies. The software is provided "as is" and
{_HOLDER} {_one_of("disclaims", "disclaim")} all warranties with regard to this software including
all implied warranties of merchantability and fitness. In no event shall {_HOLDER} be liable for any
special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of
use, data or profits, whether in an action of contract, negligence or other tortious action, arising
out of or in connection with the use or performance of this software."""

_BULLET = '<<var;name="bullet";max="1">>'

_BSD_CONDITIONS = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or
without modification, are permitted provided that the following conditions are met: {_BULLET}
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. {_BULLET} Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = f"""This software is provided by {_HOLDER} "as is" and any
{_one_of("express", "expressed")} or implied warranties, including, but not limited to, the implied
warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall
{_HOLDER} be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether
in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
the use of this software, even if advised of the possibility of such damage."""

FULL_TEXTS = (
    Template("bsd-2-clause", FULL_TEXT, f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause",
        FULL_TEXT,
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template("isc", FULL_TEXT, _ISC),
    Template("mit", FULL_TEXT, _MIT),
)

TEMPLATES = (*PHRASES, *NOTICES, *FULL_TEXTS)
