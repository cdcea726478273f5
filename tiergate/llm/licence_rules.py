"""Sentence patterns and matching rules for the licence scanner.

Sentence patterns are regular expressions over normalised text: lower-case words and numbers with
single spaces and no punctuation, so "Version 2.0" becomes ``version 2 0``. The wording comes from
the public licence texts and their standard notices. Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A rule that identifies a licence by a sequence of consecutive sentence IDs.

    ``sentences`` is space-separated. ``a|b`` matches either ID, and a trailing ``?`` makes the
    whole term optional.
    """

    licence: str
    category: str
    sentences: str


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Prefilter: every known sentence contains one of these, so sentences without any are skipped.
KEYWORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "reserved",
        "permission",
        "provided",
        "subject",
        "governed",
    ),
    *("liable", "redistribut", "domain", "endorse", "misrepresent", "advertising"),
    *("released", "distributed", "available", "published", "modify"),
)

# (pattern, replacement) pairs that normalise equivalent spellings, applied in order.
EQUIVALENT_PHRASES = (
    (r"licenc", "licens"),
    (r"\b(?:version |ver |v ?)(?=\d)", ""),
    (r"\b(?:gnu )?affero (?:general public license|gpl)", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\b(?:gnu )?([al]?gpl)(?:v?(?=\d)| )", "$1 "),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bcreative commons (?:zero|cc0)", "cc0"),
    (r"\bcreative commons attribution", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
)

_LICENSED_UNDER_PATTERN = (
    r"(?:(?<!not )(?<!never )(?<!not be )(?<!no longer )(?<!n t )"
    r"(?:licensed|released|distributed|available|published|modify it|this file)(?: to you)? under "
    r"(?:the terms (?:and conditions )?of )?(?:the |an? )?"
    r"|subject to the terms of the |governed by (?:the|an?) |spdx license identifier )"
)
_PUBLISHED_BY_FSF_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
)

SENTENCE_PATTERNS = {
    "copyright": r"(?:copyright|©)(?: c| ©)? \d{4}",
    "all_rights_reserved": r"all rights reserved",
    "as_is": r"software is provided (?:by .{1,80} )?as is",
    "no_liability": r"in no event (?:shall|will) .{1,80} be (?:held )?liable",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"copyright notice and this permission notice shall be included in all copies",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any "
    r"purpose with or without fee is hereby granted",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"origin of this software must not be misrepresented",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "unlicense_grant": r"free and unencumbered software released into the public domain",
    "public_domain": r"(?<!not )(?<!unencumbered software )"
    r"(?:released into|dedicated to|placed in|placed into) the public domain",
    "or_later": r"(?:or (?:at your option )?(?:any )?later)",
    "under_mit": _LICENSED_UNDER_PATTERN + r"mit(?! press)",
    "under_isc": _LICENSED_UNDER_PATTERN + r"isc",
    "under_zlib": _LICENSED_UNDER_PATTERN + r"zlib",
    "under_bsd_2": _LICENSED_UNDER_PATTERN
    + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "under_bsd_3": _LICENSED_UNDER_PATTERN
    + r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "under_apache_2": _LICENSED_UNDER_PATTERN + r"apache(?: software)?(?: license)? 2",
    "under_mpl_2": _LICENSED_UNDER_PATTERN + r"mpl 2",
    "under_epl_1": _LICENSED_UNDER_PATTERN + r"epl 1",
    "under_epl_2": _LICENSED_UNDER_PATTERN + r"epl 2",
    "under_gpl_2": _LICENSED_UNDER_PATTERN + rf"gpl{_PUBLISHED_BY_FSF_PATTERN} 2",
    "under_gpl_3": _LICENSED_UNDER_PATTERN + rf"gpl{_PUBLISHED_BY_FSF_PATTERN} 3",
    "under_gpl": _LICENSED_UNDER_PATTERN + rf"gpl(?!{_PUBLISHED_BY_FSF_PATTERN} [23] )",
    "under_lgpl_2_1": _LICENSED_UNDER_PATTERN + rf"lgpl{_PUBLISHED_BY_FSF_PATTERN} 2 1",
    "under_lgpl_3": _LICENSED_UNDER_PATTERN + rf"lgpl{_PUBLISHED_BY_FSF_PATTERN} 3",
    "under_agpl_3": _LICENSED_UNDER_PATTERN + rf"agpl{_PUBLISHED_BY_FSF_PATTERN} 3",
    "under_cc0": _LICENSED_UNDER_PATTERN + r"cc0",
    "under_unlicense": _LICENSED_UNDER_PATTERN + r"unlicense",
    "under_cc_by": _LICENSED_UNDER_PATTERN + r"cc by 4",
    "under_cc_by_sa": _LICENSED_UNDER_PATTERN + r"cc by sa 4",
    "under_cc_by_nd": _LICENSED_UNDER_PATTERN + r"cc by nd 4",
    "under_cc_by_nc": _LICENSED_UNDER_PATTERN + r"cc by nc 4",
    "under_cc_by_nc_sa": _LICENSED_UNDER_PATTERN + r"cc by nc sa 4",
    "under_cc_by_nc_nd": _LICENSED_UNDER_PATTERN + r"cc by nc nd 4",
}

# Opening clauses common to all BSD licences. "All rights reserved" is part of the BSD template.
_BSD_BASE_SENTENCES = "all_rights_reserved? bsd_grant bsd_source bsd_binary"

# Each rule consumes the sentences it matches, so more specific rules must come first.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_SENTENCES} bsd_advertising bsd_endorsement",
    ),
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD_BASE_SENTENCES} bsd_endorsement"),
    LicenceRule("BSD-2-Clause", "permissive", f"{_BSD_BASE_SENTENCES} as_is"),
    LicenceRule("BSD-3-Clause", "permissive", "all_rights_reserved? under_bsd_3"),
    LicenceRule("BSD-2-Clause", "permissive", "all_rights_reserved? under_bsd_2"),
    LicenceRule("MIT", "permissive", "all_rights_reserved? mit_grant mit_notice"),
    LicenceRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenceRule("MIT", "permissive", "all_rights_reserved? under_mit"),
    LicenceRule("ISC", "permissive", "all_rights_reserved? isc_grant|under_isc"),
    LicenceRule("Zlib", "permissive", "zlib_grant zlib_origin"),
    LicenceRule("Zlib", "permissive", "under_zlib"),
    LicenceRule("Apache-2.0", "permissive", "all_rights_reserved? under_apache_2"),
    LicenceRule("AGPL-3.0-or-later", "copyleft", "under_agpl_3 or_later"),
    LicenceRule("AGPL-3.0-only", "copyleft", "under_agpl_3"),
    LicenceRule("LGPL-3.0-or-later", "copyleft", "under_lgpl_3 or_later"),
    LicenceRule("LGPL-3.0-only", "copyleft", "under_lgpl_3"),
    LicenceRule("LGPL-2.1-or-later", "copyleft", "under_lgpl_2_1 or_later"),
    LicenceRule("LGPL-2.1-only", "copyleft", "under_lgpl_2_1"),
    LicenceRule("GPL-3.0-or-later", "copyleft", "under_gpl_3 or_later"),
    LicenceRule("GPL-3.0-only", "copyleft", "under_gpl_3"),
    LicenceRule("GPL-2.0-or-later", "copyleft", "under_gpl_2 or_later"),
    LicenceRule("GPL-2.0-only", "copyleft", "under_gpl_2"),
    LicenceRule("GPL-1.0-or-later", "copyleft", "under_gpl"),
    LicenceRule("MPL-2.0", "copyleft", "under_mpl_2"),
    LicenceRule("EPL-2.0", "copyleft", "all_rights_reserved? under_epl_2"),
    LicenceRule("EPL-1.0", "copyleft", "all_rights_reserved? under_epl_1"),
    LicenceRule("CC-BY-4.0", "permissive", "under_cc_by"),
    LicenceRule("CC-BY-SA-4.0", "copyleft", "under_cc_by_sa"),
    LicenceRule("CC-BY-ND-4.0", "restricted", "under_cc_by_nd"),
    LicenceRule("CC-BY-NC-4.0", "restricted", "under_cc_by_nc"),
    LicenceRule("CC-BY-NC-SA-4.0", "restricted", "under_cc_by_nc_sa"),
    LicenceRule("CC-BY-NC-ND-4.0", "restricted", "under_cc_by_nc_nd"),
    LicenceRule("CC0-1.0", "public_domain", "under_cc0"),
    LicenceRule("Unlicense", "public_domain", "unlicense_grant|under_unlicense"),
    LicenceRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenceRule("LicenseRef-All-Rights-Reserved", "proprietary", "all_rights_reserved"),
)
