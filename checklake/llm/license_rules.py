"""License detection rules, listed in tie-breaking order.

Each pattern is a regex over whole lowercase words separated by single spaces, so "GPL-2.0+" is
normalized to "gpl 2 0" and `\\w+` matches any one word. A pattern is only evaluated on texts that
contain one of its keywords, so every match must include one. Labels are SPDX IDs where available.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Strength of a match. A denial has no label and only suppresses the matches it overlaps."""

    MENTION = 1
    NAME = 2
    WORDING = 3
    DENIAL = 4


class Rule(NamedTuple):
    """A detection rule. `keywords` is space-separated. A `base` rule's label is never suppressed."""

    label: str | None
    keywords: str
    pattern: str
    priority: Priority = Priority.NAME
    base: bool = False


LICENSE_PATTERN = "licen[sc]e"
VERSION_PREFIX_PATTERN = "(?:version |ver |v ?)?"
GPL_PATTERN = f"general public {LICENSE_PATTERN}"
FSF_PATTERN = "(?:as published by the free software foundation (?:either )?)?"
OR_LATER_PATTERN = f"(?:of the {LICENSE_PATTERN} )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
CC_URL_PATTERN = "creativecommons org licenses"
LICENSE_KEYWORDS = "license licence licensed licenced licenses"

BASE_RULES = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
)

DENIAL_RULES = (
    ("not", r"not (?:\w+ )?(?:licen[sc]ed|released|distributed) under (?:the |a )?\w+"),
    ("longer", r"no longer (?:licen[sc]ed|released|available) under (?:the |a )?\w+"),
    (
        "incompatible",
        r"incompatible with (?:the )?(?:gnu )?(?:[al]?gpl(?:v\d)?|general public)",
    ),
    ("compatible", r"(?:[al]?gpl|dfsg) compatible"),
    ("domain", "not (?:yet )?in the public domain"),
    ("domain", "public domain names?"),
)

WORDING_RULES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "included in all copies or substantial portions of the software",
    ),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit-0", "spdx", "spdx license identifier mit 0"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "(?:and or |and )distribute this software for any purpose with or without fee",
    ),
    ("isc", "opensource", "opensource org licenses? isc"),
    (
        "hpnd",
        "documentation",
        "documentation for any purpose and without fee is hereby granted",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    ("bsd", "governed", f"governed by a bsd style {LICENSE_PATTERN}"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) (?:old licenses )?gpl"),
    (
        "gpl-2.0",
        "licenses",
        "licenses for most software are designed to take away your",
    ),
    ("gpl-3.0", "copyleft", "gnu general public license is a free copyleft license"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)"),
    ("agpl", "gnu", "gnu org licenses agpl"),
    (
        "agpl",
        "cooperation",
        "ensure cooperation with the community in the case of network server",
    ),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("fsfap", "royalty", "modification are permitted in any medium without royalty"),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    (
        "classpath-exception",
        "independent",
        "to link this library with independent modules",
    ),
    (
        "font-exception",
        "font",
        "exception if you create a document which uses this font",
    ),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software",
    ),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php software freely available from"),
    (
        "perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language)?",
    ),
    ("ruby", "ruby", "under the same terms as ruby"),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "disclaimers", "this list of conditions and the following disclaimers"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("unicode", "unicode", "unicode org (?:copyright html|license txt|terms of use)"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_URL_PATTERN} by nc nd"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_URL_PATTERN} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{CC_URL_PATTERN} by nc"),
    ("cc-by-nd", "creativecommons", f"{CC_URL_PATTERN} by nd"),
    ("cc-by-sa", "creativecommons", f"{CC_URL_PATTERN} by sa"),
    ("cc-by", "creativecommons", f"{CC_URL_PATTERN} by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    (
        "public-domain",
        "domain",
        "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    ),
    (
        "us-government",
        "government",
        "a work of the (?:united states|u ?s) (?:federal )?government",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("proprietary", "reproduced", r"no part of this \w+ may be reproduced"),
    (
        "proprietary",
        "unauthorized unauthorised",
        r"unauthori[sz]ed copying of this \w+",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "sold", "(?:software|product|application) is licensed not sold"),
    ("no-ai-training", "train", "not be used to train (?:ai|artificial intelligence)"),
    (
        "no-ai-training",
        "mining",
        r"reserved including(?: \w+){0,3} text and data mining",
    ),
)

NAME_RULES = (
    # GNU
    (
        "gpl-2.0-or-later",
        "general",
        f"(?:gnu )?{GPL_PATTERN} {FSF_PATTERN}{VERSION_PREFIX_PATTERN}2(?: 0)? {OR_LATER_PATTERN}",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"(?:gnu )?{GPL_PATTERN} {FSF_PATTERN}{VERSION_PREFIX_PATTERN}3(?: 0)? {OR_LATER_PATTERN}",
    ),
    (
        "gpl-2.0-or-later",
        "gpl gplv2",
        f"(?:gpl {VERSION_PREFIX_PATTERN}2|gplv2)(?: 0)? {OR_LATER_PATTERN}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl gplv3",
        f"(?:gpl {VERSION_PREFIX_PATTERN}3|gplv3)(?: 0)? {OR_LATER_PATTERN}",
    ),
    (
        "gpl-1.0",
        "general",
        f"(?:gnu )?{GPL_PATTERN} {FSF_PATTERN}{VERSION_PREFIX_PATTERN}1(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general",
        f"(?:gnu )?{GPL_PATTERN} {FSF_PATTERN}{VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    (
        "gpl-3.0",
        "general",
        f"(?:gnu )?{GPL_PATTERN} {FSF_PATTERN}{VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    (
        "gpl-2.0",
        "gpl gplv2 gpl2",
        f"(?:gnu )?(?:gpl {VERSION_PREFIX_PATTERN}2|gplv?2)(?: 0)?",
    ),
    (
        "gpl-3.0",
        "gpl gplv3 gpl3",
        f"(?:gnu )?(?:gpl {VERSION_PREFIX_PATTERN}3|gplv?3)(?: 0)?",
    ),
    ("gpl", "gnu", f"gnu (?:gpl|general public licence|public {LICENSE_PATTERN})"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library {GPL_PATTERN}(?: {FSF_PATTERN}{VERSION_PREFIX_PATTERN}2(?: 0)?)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser {GPL_PATTERN} {FSF_PATTERN}{VERSION_PREFIX_PATTERN}2 1(?: {OR_LATER_PATTERN})?",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser {GPL_PATTERN} {FSF_PATTERN}{VERSION_PREFIX_PATTERN}3(?: 0)?(?: {OR_LATER_PATTERN})?",
    ),
    ("lgpl-2.1", "lgpl lgplv2", f"(?:lgpl {VERSION_PREFIX_PATTERN}2|lgplv2) 1"),
    ("lgpl-3.0", "lgpl lgplv3", f"(?:lgpl {VERSION_PREFIX_PATTERN}3|lgplv3)(?: 0)?"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:{GPL_PATTERN}|gpl)"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero {GPL_PATTERN} {FSF_PATTERN}{VERSION_PREFIX_PATTERN}3(?: 0)?(?: {OR_LATER_PATTERN})?",
    ),
    ("agpl-3.0", "agpl agplv3", f"(?:agpl {VERSION_PREFIX_PATTERN}3|agplv3)(?: 0)?"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{GPL_PATTERN}|gpl)"),
    (
        "gfdl-1.2",
        "documentation",
        f"gnu free documentation {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"gnu free documentation {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 3",
    ),
    ("gfdl", "gnu", f"gnu (?:free documentation {LICENSE_PATTERN}|fdl)"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    # Permissive
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{LICENSE_PATTERN} )?{VERSION_PREFIX_PATTERN}2 0",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:{LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}2|{VERSION_PREFIX_PATTERN}2 licen[sc]ed?)",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 1",
    ),
    (
        "apache-1.0",
        "apache",
        f"apache (?:software )?{LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 0",
    ),
    (
        "apache",
        "apache",
        f"apache (?:licence|licensed|lizenz|software {LICENSE_PATTERN})",
    ),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit", LICENSE_KEYWORDS, f"mit (?:licence|licen[sc]ed|style {LICENSE_PATTERN})"),
    ("mit", LICENSE_KEYWORDS, f"(?:licen[sc]ed under|{LICENSE_PATTERN}) (?:the )?mit"),
    ("mit", "licencia", "licencia mit"),
    ("mit", "expat", f"expat {LICENSE_PATTERN}"),
    ("x11", "x11", f"(?:mit )?x11 {LICENSE_PATTERN}"),
    ("isc", "isc", f"isc {LICENSE_PATTERN}|{LICENSE_PATTERN} isc"),
    ("0bsd", "0bsd zero", "0bsd|zero clause bsd|bsd zero clause"),
    ("bsd-1-clause", "bsd", "bsd 1 clause"),
    ("bsd-2-clause-patent", "bsd", "bsd (?:2 clause )?(?:plus )?patent"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE_PATTERN})?",
    ),
    (
        "bsd-2-clause",
        "simplified freebsd",
        f"(?:simplified bsd|freebsd) {LICENSE_PATTERN}",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE_PATTERN}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE_PATTERN})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {LICENSE_PATTERN}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd 4 clause|(?:4|four) clause bsd|original bsd {LICENSE_PATTERN}",
    ),
    ("bsd", "bsd", "bsd (?:style |like )?licen[sc]ed?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE_PATTERN}"),
    ("libpng", "libpng", f"libpng {LICENSE_PATTERN}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE_PATTERN}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE_PATTERN}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE_PATTERN}"),
    (
        "python-2.0",
        "python psf",
        f"(?:python software foundation|psf) {LICENSE_PATTERN}",
    ),
    ("php", "php", f"php {LICENSE_PATTERN}"),
    ("zend-2.0", "zend", f"zend (?:engine )?{LICENSE_PATTERN}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE_PATTERN}"),
    (
        "artistic-1.0",
        "artistic",
        f"artistic (?:{LICENSE_PATTERN} )?{VERSION_PREFIX_PATTERN}1 0",
    ),
    (
        "artistic-2.0",
        "artistic",
        f"artistic (?:{LICENSE_PATTERN} )?{VERSION_PREFIX_PATTERN}2 0",
    ),
    ("clartistic", "clarified", f"clarified artistic {LICENSE_PATTERN}"),
    (
        "artistic",
        "artistic",
        f"(?:perl artistic {LICENSE_PATTERN}|terms of the artistic {LICENSE_PATTERN})",
    ),
    ("afl", "academic", f"academic free {LICENSE_PATTERN}"),
    ("ecl", "educational", f"educational community {LICENSE_PATTERN}"),
    ("efl", "eiffel", f"eiffel forum {LICENSE_PATTERN}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE_PATTERN}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE_PATTERN}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {LICENSE_PATTERN})"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {LICENSE_PATTERN}"),
    ("oldap", "openldap", f"openldap public {LICENSE_PATTERN}"),
    ("curl", "curl", f"curl {LICENSE_PATTERN}"),
    ("icu", "icu", f"icu {LICENSE_PATTERN}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE_PATTERN}(?: agreement)?"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document |software and document )(?:notice and )?{LICENSE_PATTERN}",
    ),
    ("zpl", "zope", f"zope public {LICENSE_PATTERN}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE_PATTERN}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE_PATTERN}"),
    ("miros", "miros", f"miros {LICENSE_PATTERN}"),
    ("ntp", "ntp", f"ntp {LICENSE_PATTERN}"),
    ("tcl", "tcl", f"tcl (?:tk )?{LICENSE_PATTERN}"),
    ("vim", "vim", f"vim {LICENSE_PATTERN}"),
    ("edl-1.0", "eclipse", f"eclipse distribution {LICENSE_PATTERN}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {LICENSE_PATTERN}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("wtfpl", "want", rf"do what the \w+ you want to public {LICENSE_PATTERN}"),
    ("beerware", "beer beerware", f"beer ?ware {LICENSE_PATTERN}"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    # Weak and other copyleft
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_PATTERN}|mpl) {VERSION_PREFIX_PATTERN}1 0",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_PATTERN}|mpl) {VERSION_PREFIX_PATTERN}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_PATTERN}|mpl) {VERSION_PREFIX_PATTERN}2 0",
    ),
    ("mpl", "mozilla", f"mozilla public {LICENSE_PATTERN}"),
    ("npl", "netscape", f"netscape public {LICENSE_PATTERN}"),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {LICENSE_PATTERN}|epl) {VERSION_PREFIX_PATTERN}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {LICENSE_PATTERN}|epl) {VERSION_PREFIX_PATTERN}2 0",
    ),
    ("epl", "eclipse", f"eclipse public {LICENSE_PATTERN}"),
    ("cpl-1.0", "common", f"common public {LICENSE_PATTERN}"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE_PATTERN}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE_PATTERN}"),
    ("cddl-1.1", "cddl", f"cddl {VERSION_PREFIX_PATTERN}1 1"),
    ("cddl", "distribution", f"common development and distribution {LICENSE_PATTERN}"),
    ("spl-1.0", "sun", f"sun public {LICENSE_PATTERN}"),
    ("sissl", "sun", f"sun industry standards source {LICENSE_PATTERN}"),
    ("eupl-1.1", "eupl", f"eupl {VERSION_PREFIX_PATTERN}1 1"),
    ("eupl-1.2", "eupl", f"eupl {VERSION_PREFIX_PATTERN}1 2"),
    ("eupl", "european", f"european union public {LICENSE_PATTERN}"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "cecill",
        "cecill",
        f"cecill (?:{LICENSE_PATTERN}|{VERSION_PREFIX_PATTERN}2(?: [01])?)|licence cecill",
    ),
    ("osl", "software", f"open software {LICENSE_PATTERN}"),
    ("apsl", "apple", f"apple public source {LICENSE_PATTERN}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE_PATTERN}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE_PATTERN}"),
    ("qpl-1.0", "q", f"q public {LICENSE_PATTERN}"),
    ("lppl", "latex", f"latex project public {LICENSE_PATTERN}"),
    ("erlpl", "erlang", f"erlang public {LICENSE_PATTERN}"),
    ("lpl", "lucent", f"lucent public {LICENSE_PATTERN}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE_PATTERN}"),
    ("wxwindows", "wxwindows", f"wxwindows library {LICENSE_PATTERN}"),
    ("cal-1.0", "autonomy", f"cryptographic autonomy {LICENSE_PATTERN}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE_PATTERN})"),
    ("shl", "solderpad", f"solderpad hardware {LICENSE_PATTERN}"),
    ("tapr-ohl", "tapr", f"tapr open hardware {LICENSE_PATTERN}"),
    # Source-available and restricted
    ("sspl-1.0", "server", f"server side public {LICENSE_PATTERN}"),
    ("busl-1.1", "business", f"business source {LICENSE_PATTERN}"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE_PATTERN}"),
    ("fsl", "functional", f"functional source {LICENSE_PATTERN}"),
    ("commons-clause", "clause", "commons clause"),
    ("confluent-community", "confluent", f"confluent community {LICENSE_PATTERN}"),
    ("rsal", "redis", f"redis source available {LICENSE_PATTERN}"),
    ("polyform-noncommercial", "polyform", f"polyform {NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("prosperity", "prosperity", f"prosperity public {LICENSE_PATTERN}"),
    ("parity", "parity", f"parity public {LICENSE_PATTERN}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE_PATTERN}"),
    ("aladdin", "aladdin", f"aladdin free public {LICENSE_PATTERN}"),
    ("ms-rsl", "microsoft", f"microsoft reference source {LICENSE_PATTERN}"),
    ("openrail", "openrail rail", "(?:creativeml|bigscience|bigcode) (?:open ?)?rail"),
    ("llama-community", "llama", rf"llama (?:\d ){{0,2}}community {LICENSE_PATTERN}"),
    ("eula", "agreement", f"end user {LICENSE_PATTERN} agreement"),
    # Creative Commons
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {NC} {ND}"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {NC} {SA}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {NC}"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {ND}"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {SA}"),
    ("cc-by", "attribution", "creative commons attribution"),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen",
    ),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    ("cc-by-nc", "atribución", "(?:creative commons )?atribución no ?comercial"),
    ("cc-by-sa", "atribución", "(?:creative commons )?atribución compartir ?igual"),
    (
        "cc-by",
        "atribución reconocimiento",
        "creative commons (?:atribución|reconocimiento)",
    ),
    (
        "cc0",
        "cc0 commons",
        "cc0 (?:1 0|universal|public domain)|creative commons (?:cc0|zero)",
    ),
    # Data, documents and fonts
    ("odbl", "database", f"open database {LICENSE_PATTERN}"),
    ("odc-by", "commons odc", "open data commons attribution|odc by"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{LICENSE_PATTERN}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {LICENSE_PATTERN} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {LICENSE_PATTERN} agreement) sharing",
    ),
    ("ogl-canada", "canada", f"open government {LICENSE_PATTERN} canada"),
    ("ogl-uk", "government", f"open government {LICENSE_PATTERN}"),
    ("opl-uk", "parliament", f"open parliament {LICENSE_PATTERN}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("nlod", "norwegian", f"norwegian {LICENSE_PATTERN} for open government data"),
    ("iodl", "italian", f"italian open data {LICENSE_PATTERN}"),
    ("lal", "art", f"free art {LICENSE_PATTERN}|licence art libre"),
    ("opubl", "publication", f"open publication {LICENSE_PATTERN}"),
    ("open-game", "game", f"open game {LICENSE_PATTERN}"),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{LICENSE_PATTERN}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE_PATTERN}"),
    ("ubuntu-font", "ubuntu", f"ubuntu font {LICENSE_PATTERN}"),
    ("ipa", "ipa", f"ipa font {LICENSE_PATTERN}"),
    # Reserved rights
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
)

MENTION_RULES = (
    ("gpl", "gpl general", f"gpl|{GPL_PATTERN}"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("odbl", "odbl", "odbl"),
    ("sspl-1.0", "sspl", "sspl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", "cc0"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain gemeinfrei", "in the public domain|gemeinfrei"),
    ("public-domain", "domaine dominio", "dans le domaine public|de dominio público"),
    ("non-commercial", "use", f"for (?:personal (?:and )?)?{NC} use only"),
    ("copyright", "copyright", r"copyright (?:c |© )?(?:19|20)\d\d"),
)

RULES = (
    *(Rule(None, *rule, Priority.DENIAL) for rule in DENIAL_RULES),
    *(Rule(*rule, Priority.WORDING) for rule in WORDING_RULES),
    *(Rule(*rule, Priority.NAME, base=True) for rule in BASE_RULES),
    *(Rule(*rule, Priority.NAME) for rule in NAME_RULES),
    *(Rule(*rule, Priority.MENTION) for rule in MENTION_RULES),
)
