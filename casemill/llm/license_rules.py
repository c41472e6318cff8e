"""License sentence patterns, and the rules that map sequences of them to licenses.

Sentence patterns are Java regular expressions over normalized text: lowercase, American spelling,
punctuation replaced by single spaces, and versions formatted as in ``gpl 3.0``. A pattern may have
one capture group for the version, which becomes part of the sentence ID: ``GPL-3.0``.

``STATEMENTS`` match declarations that a work is under a named license. ``CLAUSES`` match the
license texts themselves.
"""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseRule(NamedTuple):
    """A rule that maps the consecutive sentence IDs in ``sentences`` to a ``license``.

    ``#`` is a version placeholder in both fields, and a trailing ``?`` makes an ID optional.
    ``...`` is a wildcard for the body of a long license: it matches everything up to the next ID,
    but cannot cross an "all rights reserved" notice or the start of another license.
    """

    license: str
    terms: str
    sentences: str


# The first two patterns always imply licensing; the third does so only before a license name.
_LICENSE_TAG = r"\bspdx license identifier|^license"
_LICENSED_UNDER = rf"\b(?:re)?licensed under|{_LICENSE_TAG}"
_RELEASED_UNDER = (
    r"\b(?:(?:released|distributed|published|available|provided|to you|modify (?:it|this document))"
    r" under|governed by|subject to|bound by)"
)
# Text allowed before the license name: articles and other filler words, alternative licenses, and
# an earlier clause, as in "the code under X and the text under Y".
_ARTICLES = r"(?: (?:the|a|an|this|either|both|terms|and conditions|of|gnu|sil)){0,9}"
_OTHER_LICENSES = (
    rf"(?:(?: [\w.]+){{0,6}}? (?:license|\d\.\d|clause|mit|gpl) (?:or|and){_ARTICLES})"
)
_GRANT = f"(?:{_LICENSED_UNDER}|{_RELEASED_UNDER})(?: .{{0,100}}? under)??{_ARTICLES}{_OTHER_LICENSES}?"
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: (\d\.\d))?"
_DATE = r" (?:\d+ |\d\.0 )?[a-z]+ \d{4}\b"


def _grant_pattern(name: str, version: str = _VERSION) -> str:
    """Build a regex matching a grant of the named license, alone or as one of several."""
    return rf"{_GRANT} (?:{name})\b{version}"


def _ambiguous_grant_pattern(name: str, version: str = _VERSION) -> str:
    """Like ``_grant_pattern``, but require licensing context because the name is ambiguous."""
    explicit_grant = (
        rf"{_GRANT} (?:{name})(?=(?: style| or \w+)? (?:licenses?|\d\.\d)\b)"
    )
    list_grant = rf"(?:{_LICENSED_UNDER}){_ARTICLES}(?:{_OTHER_LICENSES} (?:{name})\b| (?:{name})(?= or | and |$))"
    return (
        rf"(?:{explicit_grant}|{list_grant}|(?:{_LICENSE_TAG}) (?:{name})\b){version}"
    )


def _creative_commons_pattern(*elements: str) -> str:
    long_forms = {"nc": "non ?commercial", "nd": "no ?deriv\\w*", "sa": "share ?alike"}
    required = "".join(f" (?:{element}|{long_forms[element]})" for element in elements)
    negative_lookahead = rf"(?! (?:{'|'.join([*long_forms, *long_forms.values()])})\b)"
    return _grant_pattern(
        f"(?:cc|creative commons) (?:by|attribution){required}{negative_lookahead}"
    )


STATEMENTS = {
    "APACHE": _ambiguous_grant_pattern("apache(?: software)?"),
    "AGPL": _grant_pattern("agpl|affero general public license"),
    "LGPL": _grant_pattern("lgpl|(?:lesser|library) general public license"),
    "GPL": _grant_pattern("gpl|general public license"),
    "MPL": _grant_pattern("mpl|mozilla public license"),
    "EPL": _grant_pattern(r"epl(?= license| \d|$)|eclipse public license"),
    "GFDL": _grant_pattern("gfdl|free documentation license"),
    "CDDL": _grant_pattern(
        "cddl|common development and distribution license(?: cddl)?"
    ),
    "EUPL": _grant_pattern("eupl|european union public license(?: eupl)?"),
    "ODBL": _grant_pattern("odbl|open database license(?: odbl)?"),
    "OFL": _grant_pattern("ofl|open font license"),
    "ARTISTIC": _grant_pattern(r"artistic(?= license| \d)"),
    "SSPL": _grant_pattern("sspl|server side public license"),
    "BUSL": _grant_pattern("busl|business source license"),
    "BOOST": _grant_pattern(r"boost software license|bsl 1\.0", ""),
    "ZLIB": _ambiguous_grant_pattern("zlib", ""),
    "MIT": _ambiguous_grant_pattern("mit", ""),
    "ISC": _ambiguous_grant_pattern("isc", ""),
    "BSD2": _grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd", ""),
    "BSD3": _grant_pattern(
        "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd", ""
    ),
    "BSD": _ambiguous_grant_pattern(r"bsd(?! \d clause)", ""),
    "CC0": _grant_pattern("cc0|creative commons zero", ""),
    "CC_BY": _creative_commons_pattern(),
    "CC_BY_SA": _creative_commons_pattern("sa"),
    "CC_BY_ND": _creative_commons_pattern("nd"),
    "CC_BY_NC": _creative_commons_pattern("nc"),
    "CC_BY_NC_SA": _creative_commons_pattern("nc", "sa"),
    "CC_BY_NC_ND": _creative_commons_pattern("nc", "nd"),
    "UNLICENSE": _grant_pattern("unlicense", "")
    + r"|\bthis is free and unencumbered software\b",
    "PUBLIC_DOMAIN": (
        r"\b(?:(?:this|these)(?: \w+){0,6}? (?:is|are)|placed|released|dedicated)"
        r" (?:in|into|to) the public domain\b"
    ),
}
# Words that negate the rest of a sentence or make it hypothetical.
NEGATION = (
    r"\b(?:not|no(?! deriv)|none|never|neither|nor|nothing|cannot|\w+n t|formerly|previously"
    r"|if|whether|would|should|could|might|unless(?! (?:\w+ ){0,2}otherwise))\b"
    r"|^(?:is|are|was|were|can|does)\b"
)

CLAUSES = {
    "OR_LATER": r"\bany later version\b|\d or later\b",
    "COPYRIGHT": r"\bcopyright (?:c |copyright )?(?:19|20)\d\d\b",
    "ALL_RIGHTS": r"\ball rights (?:are )?reserved\b",
    "AGPL_TITLE": rf"\bgnu affero general public license (\d\.\d){_DATE}",
    "LGPL_TITLE": rf"\bgnu (?:lesser|library) general public license (\d\.\d){_DATE}",
    "GPL_TITLE": rf"\bgnu general public license (\d\.\d){_DATE}",
    "GFDL_TITLE": rf"\bgnu free documentation license (\d\.\d){_DATE}",
    "APACHE_TITLE": rf"\bapache license (\d\.\d){_DATE}",
    "MPL_TITLE": r"^mozilla public license (\d\.\d)$",
    "VERBATIM": r"\beveryone is permitted to copy and distribute verbatim copies\b",
    "TERMS_END": r"^end of terms and conditions\b",
    "HOW_TO_APPLY": r"\bhow to (?:apply these terms|apply the apache license|use this license)\b",
    "MPL_GRANT": r"\bhereby grants you a world wide royalty free non exclusive license\b",
    "MPL_PORTIONS": r"^portions created by\b.{0,80}\bare copyright\b",
    "ARTISTIC_INTENT": r"\bmaintains some semblance of artistic control over the development\b",
    "ARTISTIC_COPIES": r"\byou may make and give away verbatim copies of the source form\b",
    "CC0_WAIVER": r"\baffirmer hereby overtly fully permanently irrevocably and unconditionally\b",
    "MIT_GRANT": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "MIT_NOTICE": r"\bthis permission notice (?:\w+ ){0,4}shall be included in all copies\b",
    "ISC_GRANT": r"\bpermission to use copy modify and (?:or )?distribute this software for any",
    "ISC_NOTICE": r"\bprovided that the above copyright notice and this permission notice appear\b",
    "BSD_GRANT": r"\bredistribution and use in source and binary forms\b",
    "BSD_SOURCE": r"\bredistributions of source code must retain\b",
    "BSD_BINARY": r"\bredistributions in binary form must reproduce\b",
    "BSD_ADVERT": r"\ball advertising materials mentioning features or use of this software\b",
    "BSD_ENDORSE": r"\bbe used to endorse or promote products derived from this software\b",
    "BOOST_GRANT": r"\bpermission is hereby granted free of charge to any person or organization\b",
    "BOOST_NOTICE": r"\bthe copyright notices in the software and this entire statement\b",
    "ZLIB_GRANT": r"\bpermission is granted to anyone to use this software for any purpose\b",
    "ZLIB_ORIGIN": r"\bthe origin of this software must not be misrepresented\b",
    "ZLIB_ALTERED": r"\bmust be plainly marked as such and must not be misrepresented\b",
    "ZLIB_NOTICE": r"\bthis notice may not be removed or altered from any source distribution\b",
    "NO_WARRANTY": r"\b(?:provided|distributed)\b.{0,80}\bas is\b|\bwithout any warranty\b",
    "NO_LIABILITY": r"\bin no event shall\b.{0,100}\bbe liable\b",
    "SEE_LICENSE": (
        r"\b(?:see|obtain a copy of|received a copy of|in compliance with) the\b.{0,40}\blicense\b"
    ),
}
SENTENCES = STATEMENTS | CLAUSES


def _versioned_rules(
    name: str, terms: str, sentence_id: str
) -> tuple[LicenseRule, ...]:
    return LicenseRule(f"{name}-#", terms, f"{sentence_id}-#"), LicenseRule(
        name, terms, sentence_id
    )


def _gnu_rules(name: str) -> tuple[LicenseRule, ...]:
    return (
        LicenseRule(f"{name}-#-or-later", "copyleft", f"{name}-# OR_LATER"),
        LicenseRule(f"{name}-#-only", "copyleft", f"{name}-#"),
        LicenseRule(name, "copyleft", name),
    )


def _full_text_rules(
    license_name: str, terms: str, name: str
) -> tuple[LicenseRule, ...]:
    """Build rules for a full text with or without its non-granting sample notice, or its header."""
    title = f"{name}_TITLE-#"
    endings = (
        f"... HOW_TO_APPLY ... {name}-# OR_LATER?",
        "... TERMS_END",
        "COPYRIGHT? VERBATIM",
    )
    return tuple(
        LicenseRule(license_name, terms, f"{title} {ending}") for ending in endings
    )


# Directly before a license, these sentences reserve only the rights that the license then grants.
PREAMBLE = "COPYRIGHT ALL_RIGHTS"
_BSD = "ALL_RIGHTS? BSD_GRANT BSD_SOURCE BSD_BINARY"

# Ordered by precedence: a rule consumes its sentences, so longer rules precede those they contain.
RULES = (
    *_full_text_rules("AGPL-#-only", "copyleft", "AGPL"),
    *_full_text_rules("LGPL-#-only", "copyleft", "LGPL"),
    *_full_text_rules("GPL-#-only", "copyleft", "GPL"),
    *_full_text_rules("GFDL-#-only", "copyleft", "GFDL"),
    *_full_text_rules("Apache-#", "permissive", "APACHE"),
    LicenseRule(
        "MPL-#", "copyleft", "MPL_TITLE-# ... MPL_GRANT ... MPL_PORTIONS ALL_RIGHTS?"
    ),
    LicenseRule("MPL-#", "copyleft", "MPL_TITLE-# ... MPL_GRANT ... MPL-#"),
    LicenseRule("MPL-#", "copyleft", "MPL_TITLE-# ... MPL_GRANT"),
    LicenseRule("MPL-#", "copyleft", "MPL-# ... MPL_PORTIONS ALL_RIGHTS?"),
    LicenseRule("Artistic-1.0", "copyleft", "ARTISTIC_INTENT ... ARTISTIC_COPIES"),
    LicenseRule("CC0-1.0", "public-domain", "CC0_WAIVER"),
    LicenseRule("BSD-4-Clause", "permissive", f"{_BSD} BSD_ADVERT BSD_ENDORSE"),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSE"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", "ALL_RIGHTS? MIT_GRANT MIT_NOTICE"),
    LicenseRule("MIT-0", "permissive", "MIT_GRANT NO_WARRANTY"),
    LicenseRule("ISC", "permissive", "ALL_RIGHTS? ISC_GRANT ISC_NOTICE"),
    LicenseRule("0BSD", "permissive", "ISC_GRANT NO_WARRANTY"),
    LicenseRule("BSL-1.0", "permissive", "BOOST_GRANT BOOST_NOTICE"),
    LicenseRule(
        "Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED ZLIB_NOTICE"
    ),
    LicenseRule("Unlicense", "public-domain", "UNLICENSE PUBLIC_DOMAIN?"),
    *_gnu_rules("AGPL"),
    *_gnu_rules("LGPL"),
    *_gnu_rules("GPL"),
    *_gnu_rules("GFDL"),
    *_versioned_rules("MPL", "copyleft", "MPL"),
    *_versioned_rules("EPL", "copyleft", "EPL"),
    *_versioned_rules("CDDL", "copyleft", "CDDL"),
    *_versioned_rules("EUPL", "copyleft", "EUPL"),
    *_versioned_rules("ODbL", "copyleft", "ODBL"),
    *_versioned_rules("OFL", "copyleft", "OFL"),
    *_versioned_rules("Artistic", "copyleft", "ARTISTIC"),
    *_versioned_rules("SSPL", "restricted", "SSPL"),
    *_versioned_rules("BUSL", "restricted", "BUSL"),
    *_versioned_rules("Apache", "permissive", "APACHE"),
    LicenseRule("BSL-1.0", "permissive", "BOOST"),
    LicenseRule("Zlib", "permissive", "ZLIB"),
    LicenseRule("MIT", "permissive", "MIT"),
    LicenseRule("ISC", "permissive", "ISC"),
    LicenseRule("BSD-2-Clause", "permissive", "BSD2"),
    LicenseRule("BSD-3-Clause", "permissive", "BSD3"),
    LicenseRule("BSD", "permissive", "BSD"),
    *_versioned_rules("CC-BY", "permissive", "CC_BY"),
    *_versioned_rules("CC-BY-SA", "copyleft", "CC_BY_SA"),
    *_versioned_rules("CC-BY-ND", "restricted", "CC_BY_ND"),
    *_versioned_rules("CC-BY-NC", "restricted", "CC_BY_NC"),
    *_versioned_rules("CC-BY-NC-SA", "restricted", "CC_BY_NC_SA"),
    *_versioned_rules("CC-BY-NC-ND", "restricted", "CC_BY_NC_ND"),
    LicenseRule("CC0-1.0", "public-domain", "CC0"),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "PUBLIC_DOMAIN"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "ALL_RIGHTS"),
)

# Prefilter keywords. Every known sentence contains one, so sentences without any can be skipped.
CUES = (
    "advertising",
    "affirmer",
    "bound",
    "copyright",
    "distribut",
    "domain",
    "endorse",
    "governed",
    "later",
    "liable",
    "licen",
    "misrepresented",
    "permission",
    "provided",
    "reserved",
    "subject",
    "terms",
    "under",
    "unencumbered",
    "verbatim",
    "warrant",
    "©",
)
# A sentence that matches this but no known sentence pattern warrants manual review.
LEGAL_WORDING = r"\b(?:licensed? (?:to|under|agreement)|copyrighted|redistribut\w+|written permission)\b"
