"""Signature rules for detecting license notices, in descending order of priority.

Patterns match whole words in normalized text (lowercase, single spaces, no punctuation), so "GPL-2.0" becomes
"gpl 2 0". Each table row holds a label, prefilter keywords (every match must contain at least one), and a pattern.
``{v}`` expands to an optional "version" prefix, ``{licence}`` to either spelling, and ``{gap}`` to up to eight words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A signature evaluated on texts containing any of its ``keywords``. Unlabeled rules only suppress other matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


_PLACEHOLDERS = {
    "{v}": "(?:version |ver |v ?)?",
    "{licence}": "licen[cs]e",
    "{gap}": r"(?:\S+ ){0,8}?",
}

_NEGATION_SIGNATURES = r"""
-  not         not (?:licen[cs]ed|released|distributed|available|covered) (?:under|by) (?:the |an? )?(?:gnu )?\S+
-  longer      no longer (?:licen[cs]ed|released|distributed|available) under (?:the |an? )?(?:gnu )?\S+
-  compatible,incompatible  (?:in)?compatible with (?:the |an? )?(?:gnu )?\S+
"""

# Excerpts from the license texts.
_LICENSE_TEXT_SIGNATURES = r"""
mit            hereby        permission is hereby granted free of charge to any person obtaining a copy of this software
mit            substantial   this permission notice shall be included in all copies or substantial portions
x11            consortium    the name of the x consortium shall not be used in advertising
ncsa           deal          to deal with the software without restriction
isc            fee           distribute this software for any purpose with or without fee is hereby granted provided
0bsd           fee           for any purpose with or without fee is hereby granted the software is provided
hpnd           fee           its documentation for any purpose and without fee is hereby granted
postgresql     fee           without fee and without a written agreement is hereby granted
bsd            binary        redistribution and use in source and binary forms with or without modification
bsd            retain        redistributions of source code must retain the above copyright notice
bsd            reproduce     redistributions in binary form must reproduce the above copyright notice
bsd-3-clause   endorse       may (?:not )?be used to endorse or promote products derived from this software
bsd-4-clause   advertising   all advertising materials mentioning features or use of this software
bsd-3-clause-clear  patent   no express or implied licenses to any party s patent rights are granted
apache-2.0     compliance    you may not use this file except in compliance with the license
apache-2.0     asf           licensed to the apache software foundation asf under one or more contributor
apache-1.1     apache        includes software developed by the apache software foundation
mpl-2.0        mpl           if a copy of the mpl was not distributed with this file
epl-2.0        secondary     may also be made available under the following secondary licenses
cddl           cddl          include this cddl header in each file
zlib           misrepresented  the origin of this software must not be misrepresented
zlib           plainly       altered source versions must be plainly marked as such
bsl-1.0        organization  to any person or organization obtaining a copy of the software
unlicense      unencumbered  free and unencumbered software released into the public domain
cc0-1.0        waived        has waived all copyright and related or neighbou?ring rights
cc0-1.0        dedicated     dedicated all copyright and related and neighbou?ring rights
beerware       beer          you can buy me a beer in return
blessing       blessing      in place of a legal notice here is a blessing
json           evil          the software shall be used for good not evil
openssl        openssl       includes software developed by the openssl project
ofl            font          to any person obtaining a copy of the font software
artistic       perl          under the same terms as perl itself
ruby           ruby          under the same terms as ruby
fsfap          royalty       with or without modification are permitted in any medium without royalty
fsful          unlimited     gives unlimited permission to copy (?:and or )?distribute
gfdl           invariant     with no invariant sections no front cover texts
unicode        unicode       obtaining a copy of the unicode data files
fair           instrument    usage of the works is permitted provided that this instrument is retained
proprietary    reproduced    no part of this \S+ may be reproduced
proprietary    prohibited    unauthori[sz]ed (?:copying|reproduction|use|distribution) {gap}prohibited
proprietary    rewritten     may not be published broadcast rewritten or redistributed
proprietary    confidential  proprietary and confidential|confidential and proprietary
proprietary    written       (?:copied|reproduced|distributed) without {gap}written (?:permission|consent)
no-training    mining        including (?:those )?for text and data mining
no-training    train         may not be used to train {gap}(?:models?|artificial intelligence)
"""

# License names and URLs that identify a specific version or variant.
_EXACT_NAME_SIGNATURES = r"""
apache-2.0     apache        apache (?:software )?(?:{licence} )?{v}2(?: 0)?
apache-2.0     apache2       apache2 (?:0|{licence})
apache-2.0     apache        apache org licenses license 2 0
apache-1.1     apache        apache (?:software )?(?:{licence} )?{v}1 1
apache-1.0     apache        apache (?:software )?(?:{licence} )?{v}1 0
mit-0          attribution   mit no attribution
mit-0          mit           (?:identifier|{licence}|under) mit 0
0bsd           0bsd          0bsd
0bsd           bsd           bsd zero clause|zero clause bsd
bsd-1-clause   bsd           bsd 1 clause|(?:1|one) clause bsd
bsd-2-clause   bsd           bsd 2 clause|(?:2|two) clause bsd
bsd-2-clause   simplified    simplified bsd
bsd-2-clause   freebsd       freebsd {licence}
bsd-2-clause-patent  bsd     bsd 2 clause (?:plus )?patent
bsd-3-clause   bsd           bsd 3 clause|(?:3|three) clause bsd
bsd-3-clause   bsd           (?:new|modified|revised) bsd
bsd-3-clause-clear  bsd      bsd 3 clause clear|clear bsd
bsd-4-clause   bsd           bsd 4 clause|(?:4|four) clause bsd
bsd-4-clause   bsd           (?:original|old) bsd {licence}
mpl-1.0        mozilla,mpl   (?:mozilla public {licence}|mpl) {v}1 0
mpl-1.1        mozilla,mpl   (?:mozilla public {licence}|mpl) {v}1 1
mpl-2.0        mozilla,mpl   (?:mozilla public {licence}|mpl) {v}2(?: 0)?
npl-1.1        netscape,npl  (?:netscape public {licence}|npl) {v}1 1
epl-1.0        eclipse,epl   (?:eclipse public {licence}|epl) {v}1 ?0
epl-2.0        eclipse,epl   (?:eclipse public {licence}|epl) {v}2 ?0
edl-1.0        eclipse       eclipse distribution {licence}(?: {v}1 0)?
cpl-1.0        common,cpl    (?:common public {licence}|cpl) {v}1 0
cddl-1.0       common,cddl   (?:common development and distribution {licence}|cddl) {v}1 0
cddl-1.1       common,cddl   (?:common development and distribution {licence}|cddl) {v}1 1
cpal-1.0       common,cpal   common public attribution {licence}|cpal {v}1 0
eupl-1.0       union,eupl    (?:european union public {licence}|eupl) {v}1 0
eupl-1.1       union,eupl    (?:european union public {licence}|eupl) {v}1 1
eupl-1.2       union,eupl    (?:european union public {licence}|eupl) {v}1 2
artistic-1.0   artistic      artistic (?:{licence} )?{v}1 0
artistic-2.0   artistic      artistic (?:{licence} )?{v}2 0
afl-2.1        academic,afl  (?:academic free {licence}|afl) {v}2 1
afl-3.0        academic,afl  (?:academic free {licence}|afl) {v}3 0
osl-2.1        software,osl  (?:open software {licence}|osl) {v}2 1
osl-3.0        software,osl  (?:open software {licence}|osl) {v}3 0
ecl-2.0        educational,ecl  (?:educational community {licence}|ecl) {v}2 0
bsl-1.0        boost,bsl     boost software {licence}(?: {v}1 0)?|bsl 1 0
busl-1.1       business,busl  business source {licence}(?: {v}1 1)?|busl 1 1
sspl-1.0       server,sspl   server side public {licence}(?: {v}1)?|sspl {v}1(?: 0)?
elastic-2.0    elastic       elastic (?:{licence} )?{v}2 0
upl-1.0        permissive,upl  universal permissive {licence}(?: {v}1 0)?|upl 1 0
ofl-1.0        font,ofl      (?:open font {licence}|ofl) {v}1 0
ofl-1.1        font,ofl      (?:open font {licence}|ofl) {v}1 1
lppl-1.2       latex,lppl    (?:latex project public {licence}|lppl) (?:either )?{v}1 2
lppl-1.3       latex,lppl    (?:latex project public {licence}|lppl) (?:either )?{v}1 3[abc]?
apsl-2.0       apple,apsl    (?:apple public source {licence}|apsl) {v}2 0
zpl-2.0        zope,zpl      (?:zope public {licence}|zpl) {v}2 0
zpl-2.1        zope,zpl      (?:zope public {licence}|zpl) {v}2 1
php-3.0        php           php {licence} {v}3 0|version 3 0 of the php {licence}
php-3.01       php           php {licence} {v}3 01|version 3 01 of the php {licence}
cecill-2.0     cecill        cecill {v}2(?: 0)?
cecill-2.1     cecill        cecill {v}2 1
cecill-b       cecill        cecill b
cecill-c       cecill        cecill c
mulanpsl-2.0   mulan,mulanpsl  mulan(?: ?psl| permissive software {licence}) {v}2(?: 0)?
blueoak-1.0.0  oak,blueoak   blue oak model {licence}|blueoak 1 0 0
oldap-2.8      openldap,oldap  (?:openldap public {licence}|oldap) {v}2 8
rpl-1.5        reciprocal,rpl  (?:reciprocal public {licence}|rpl) {v}1 5
cc0-1.0        cc0           cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0        zero          (?:creative commons|cc) zero
cc0-1.0        publicdomain  creativecommons org publicdomain zero 1 0
cc-pdm-1.0     publicdomain  creativecommons org publicdomain mark 1 0
cc-pdm-1.0     mark          public domain mark
odbl-1.0       odbl          odbl(?: {v}1 0)?
odbl-1.0       database      open database {licence}
odc-by-1.0     odc           odc by(?: 1 0)?
odc-by-1.0     commons       open data commons attribution {licence}
pddl-1.0       dedication,pddl  public domain dedication and {licence}|pddl 1 0
cdla-permissive  permissive  (?:community data license agreement|cdla) permissive
cdla-sharing   sharing       (?:community data license agreement|cdla) sharing
ogl-uk-2.0     government,ogl  (?:open government {licence}|ogl uk) {v}2(?: 0)?
ogl-uk-3.0     government,ogl  (?:open government {licence}|ogl uk) {v}3(?: 0)?
ogl-canada     canada        (?:open government {licence}|ogl) canada
etalab-2.0     ouverte,etalab  (?:licence ouverte|etalab) {v}2 0
dl-de-by-2.0   namensnennung,dl  datenlizenz deutschland (?:\S+ )?namensnennung|dl de by 2 0
dl-de-zero-2.0  zero         datenlizenz deutschland (?:\S+ )?zero|dl de zero 2 0
polyform-noncommercial  polyform  polyform noncommercial
polyform-small-business  polyform  polyform small business
polyform-shield  polyform    polyform shield
ms-pl          microsoft,pl  microsoft public {licence}|ms pl
ms-rl          microsoft,rl  microsoft reciprocal {licence}|ms rl
classpath-exception  classpath  classpath exception
llvm-exception  llvm         llvm exceptions?
gcc-exception  gcc           gcc runtime library exception
commons-clause  commons      commons clause
"""

# Unversioned license names, and translations of "all rights reserved".
_FAMILY_NAME_SIGNATURES = r"""
mit            mit           mit (?:style )?{licence}d?
mit            mit           (?:identifier|{licence}|(?:licen[cs]ed|released|distributed) under(?: the)?) mit
mit            opensource    opensource org licenses? mit
mit            expat         expat {licence}
x11            x11           x11 {licence}
isc            isc           isc {licence}|(?:identifier|{licence}) isc
bsd            bsd           bsd (?:style |like )?{licence}d?
apache         apache        apache (?:software )?{licence}d?
gpl            gpl           (?:gnu )?gpl
gpl            gnu           gnu (?:general )?public {licence}
gpl            licence       general public licence
gpl            gnu           licence publique générale gnu|licencia pública general (?:de )?gnu
lgpl           lesser,library  (?:gnu )?(?:lesser|library) (?:general public {licence}|gpl)
lgpl           lgpl          (?:gnu )?lgpl
agpl           affero        (?:gnu )?affero (?:general public {licence}|gpl)
agpl           agpl          (?:gnu )?agpl
gfdl           documentation,gfdl  gnu free documentation {licence}|gfdl
mpl            mozilla       mozilla public {licence}
npl            netscape      netscape public {licence}
epl            eclipse       eclipse public {licence}
cpl            common        common public {licence}
cddl           common,cddl   common development and distribution {licence}|cddl
eupl           union,eupl    european union public {licence}|eupl
artistic       artistic      artistic {licence}
afl            academic      academic free {licence}
osl            software      open software {licence}
ofl            font          open font {licence}
lppl           latex,lppl    latex project public {licence}|lppl
apsl           apple         apple public source {licence}
zpl            zope          zope public {licence}
php            php           php {licence}
psf            python,psf    (?:python software foundation|psf) {licence}
ruby           ruby          ruby {licence}
vim            vim           vim {licence}
zlib           zlib          zlib (?:libpng )?{licence}|identifier zlib
libpng         libpng        libpng {licence}
curl           curl          curl {licence}
openssl        openssl       openssl {licence}
postgresql     postgresql    postgresql {licence}
ncsa           ncsa          ncsa open source {licence}
w3c            w3c           w3c (?:software|document) (?:notice and |and document )?{licence}
unicode        unicode       unicode {licence}
imagemagick    imagemagick   imagemagick {licence}
freetype       freetype      freetype (?:project )?{licence}
sleepycat      sleepycat     sleepycat {licence}
ipl            ibm           ibm public {licence}
spl            sun           sun public {licence}
lpl            lucent        lucent public {licence}
qpl            q             q public {licence}
nasa           nasa          nasa open source agreement
cpol           project,cpol  code project open {licence}|cpol
cecill         cecill        cecill
unlicense      unlicense     unlicense
wtfpl          wtfpl         wtfpl
beerware       beer,beerware  beer ?ware
hippocratic    hippocratic   hippocratic {licence}
openrail       openrail,rail  openrail|open rail m
art-libre      art           free art {licence}|licence art libre
opl            publication   open publication {licence}
open-game      game          open game {licence}
ogl            government    open government {licence}
etalab         ouverte       licence ouverte
nlod           norwegian     norwegian {licence} for open government data
cc             commons       creative commons
public-domain  domain        (?:in|into|to) the public domain
public-domain  gemeinfrei    gemeinfrei
public-domain  domaine       dans le domaine public
public-domain  dominio       (?:en el|de) dominio público
non-commercial  commercial,noncommercial  for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
proprietary    agreement,eula  end user {licence} agreement|eula
reserved       vorbehalten   alle rechte vorbehalten
reserved       droits        tous droits r(?:é|e)serv(?:é|e)s
reserved       derechos      todos los derechos reservados
reserved       diritti       tutti i diritti (?:sono )?riservati
reserved       direitos      todos os direitos reservados
reserved       voorbehouden  alle rechten voorbehouden
reserved       prawa         wszelkie prawa zastrzeżone
"""

# Baseline phrases that every scan must report.
_PHRASE_SIGNATURES = """
cc-by          cc            cc by
gpl            general       general public license
reserved       reserved      all rights reserved
"""

# GNU licenses as (abbreviation, keyword from the full name, full name pattern, versions).
_GNU_LICENSES = (
    ("gpl", "general", "general public {licence}", ("1.0", "2.0", "3.0")),
    (
        "lgpl",
        "general",
        "(?:lesser|library) general public {licence}",
        ("2.0", "2.1", "3.0"),
    ),
    ("agpl", "affero", "affero general public {licence}", ("1.0", "3.0")),
    ("gfdl", "documentation", "free documentation {licence}", ("1.1", "1.2", "1.3")),
)

# Patterns for the spelled-out Creative Commons terms, the licenses that combine them, and their versions.
_CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
_CC_LICENSES = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _generate_gnu_signatures() -> Iterator[str]:
    or_later_suffix = " or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
    for abbrev, keyword, name, versions in _GNU_LICENSES:
        for version in versions:
            version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
            abbrev_keywords = f"{abbrev},{abbrev}{version[0]},{abbrev}v{version[0]}"
            fsf_clause = (
                "(?:as published by the free software foundation )?(?:either )?"
            )
            for keywords, pattern in (
                (abbrev_keywords, f"(?:gnu )?{abbrev}(?: {{v}}|v?){version_pattern}"),
                (
                    keyword,
                    f"(?:gnu )?{name} {fsf_clause}{{v}}{version_pattern}(?: of the {{licence}})?",
                ),
                (keyword, f"version {version_pattern} of the gnu {name}"),
            ):
                yield f"{abbrev}-{version} {keywords} {pattern}"
                yield f"{abbrev}-{version}-or-later {keywords} {pattern}{or_later_suffix}"


def _generate_cc_signatures() -> Iterator[str]:
    for terms in _CC_LICENSES:
        label, full_name = f"cc-{terms.replace(' ', '-')}", " ".join(
            map(_CC_TERMS.get, terms.split())
        )
        for keyword, pattern in (
            ("cc", f"cc {terms}"),
            ("commons", f"creative commons {full_name}"),
            ("creativecommons", f"creativecommons org licenses {terms}"),
        ):
            yield f"{label} {keyword} {pattern}"
            yield from (
                f"{label}-{v} {keyword} {pattern} {{v}}{v.replace('.', ' ')}"
                for v in _CC_VERSIONS
            )


def _rules(table: str, priority: int, confidence: float) -> tuple[LicenseRule, ...]:
    for placeholder, pattern in _PLACEHOLDERS.items():
        table = table.replace(placeholder, pattern)
    rows = (line.split(None, 2) for line in table.splitlines() if line)
    return tuple(
        LicenseRule(
            None if label == "-" else label,
            tuple(keywords.split(",")),
            pattern,
            priority,
            confidence,
        )
        for label, keywords, pattern in rows
    )


BASE_RULES = _rules(_PHRASE_SIGNATURES, 1, 0.6)
RULES = (
    *_rules(_NEGATION_SIGNATURES, 5, 0.0),
    *_rules(_LICENSE_TEXT_SIGNATURES, 4, 1.0),
    *_rules(
        "\n".join(
            [
                _EXACT_NAME_SIGNATURES,
                *_generate_gnu_signatures(),
                *_generate_cc_signatures(),
            ]
        ),
        3,
        0.9,
    ),
    *_rules(_FAMILY_NAME_SIGNATURES, 2, 0.7),
    *BASE_RULES,
)
