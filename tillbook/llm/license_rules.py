"""Detection rules for licenses and terms of use, ordered from strongest to weakest evidence.

Each line has a label and a pattern. Patterns match whole lowercase words separated by single spaces, with no
punctuation, so ``GPL-2.0`` becomes ``gpl 2 0``. Angle brackets mark the rule's keyword, which every match must
contain. Placeholders in braces are expanded from ``FRAGMENTS``. Labels follow SPDX identifiers where available.
"""

import re
from typing import NamedTuple

MAX_PRIORITY = 100
# Rule kind for the few literal phrases whose matches are always counted, even when suppressed.
BASE = "base"

FRAGMENTS = {
    "license": "licen[cs]e",
    "v": "(?:v ?|ver |version )?",
    "under": "(?:licen[cs]ed|released|distributed|published|available|provided) under(?: the terms of)?(?: the| an?)?",
    "or_later": "(?:or (?:at your option )?(?:any )?(?:later|newer)(?: version)?)",
    "by_fsf": "as published by the free software foundation (?:either )?",
    "cc_version": "(?: [1-4] [05])?",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}

# False positives that resemble a license grant. These rules have no label and suppress overlapping detections.
_NEGATIONS = """
-  <not >{under} (?:gnu )?(?:[al]?gpl\\w*|(?:lesser |affero )?general public {license})
-  <not >{under} (?:mit|bsd|isc|apache|mozilla|eclipse|creative commons|cc by|cc0)
-  <no longer >{under} \\w+(?: \\w+)?
-  not (?:yet )?in the <public domain>
-  (?:in|not )<compatible with> (?:the )?(?:gnu )?(?:[al]?gpl\\w*|general public {license})
-  <cc by> (?:e ?mail|fax|post|mistake|accident|default)
"""

# Excerpts from the license texts.
_TEXTS = """
mit  permission is hereby granted <free of charge> to any person obtaining a copy of this software
mit  the above copyright notice and this <permission notice> shall be included in all copies or substantial portions
x11  the name of the <x consortium> shall not be used in advertising
ncsa  to deal <with the software without restriction>
isc  distribute this software for any purpose <with or without fee> is hereby granted provided that
0bsd  distribute this software for any purpose <with or without fee> is hereby granted the software is provided
bsd  redistribution and use in <source and binary forms> with or without modification are permitted
bsd-3-clause  may (?:not )?be used to <endorse or promote> products derived from this software
bsd-4-clause  all <advertising materials> mentioning features or use of this software must display
bsd-3-clause-clear  no express or implied licenses to any party s <patent rights> are granted by this license
bsl-1.0  permission is hereby granted free of charge to any <person or organization> obtaining a copy of the software
zlib  the origin of this software must not be <misrepresented>
zlib  <altered source versions> must be plainly marked as such
postgresql  for any purpose without fee and without a <written agreement> is hereby granted
hpnd  that both that copyright notice and this permission notice appear in <supporting documentation>
unlicense  this is free and <unencumbered software> released into the public domain
beerware  you can <buy me a beer> in return
json  the software shall be used for <good not evil>
blessing  may you do <good and not evil>
fsfap  are permitted in any medium <without royalty> provided the copyright notice and this notice are preserved
fsful  the free software foundation gives <unlimited permission> to copy
apache-2.0  <apache license> version 2 0 january 2004
apache-1.1  this product includes software developed by the <apache software foundation>
gpl-1.0  gnu <general public license> version 1 february 1989
gpl-2.0  gnu <general public license> version 2 june 1991
gpl-3.0  gnu <general public license> version 3 29 june 2007
gpl-3.0  the gnu general public license is a free <copyleft license> for software
lgpl-2.0  gnu library <general public license> version 2 june 1991
lgpl-2.1  gnu lesser <general public license> version 2 1 february 1999
lgpl-3.0  gnu lesser <general public license> version 3 29 june 2007
agpl-3.0  gnu affero <general public license> version 3 19 november 2007
gfdl  with no <invariant sections> (?:with )?no front cover texts and (?:with )?no back cover texts
mpl-2.0  this <source code form> is subject to the terms of the mozilla public license v 2 0
mpl-1.1  the contents of this file are subject to the <mozilla public> license version 1 1
epl  the <accompanying program> is provided under the terms of this eclipse public license
cpl-1.0  the <accompanying program> is provided under the terms of this common public license
cddl  the contents of this file are subject to the terms of the <common development> and distribution license
artistic  redistribute it and or modify it under the same terms as <perl itself>
ofl  neither the <font software> nor any of its individual components
openssl  this product includes software developed by the <openssl project>
php  this product includes <php software> freely available from
cc0-1.0  has <waived all copyright> and related or neighbou?ring rights
cc0-1.0  has dedicated the work to the <public domain> by waiving all
cc-pdm  has been identified as being <free of known> restrictions under copyright law
busl-1.1  the <business source license> this document or the license is not an open source license
elastic-2.0  you may not provide the software to third parties as a <hosted or managed service>
commons-clause  does not grant to you the <right to sell the software>
proprietary  no part of this (?:publication|book|work|document|website) <may be reproduced>
proprietary  unauthori[sz]ed <copying of this file> via any medium is strictly prohibited
proprietary  this material may not be published <broadcast rewritten> or redistributed
"""

# License notices and license URLs.
_NOTICES = """
agpl-3.0-or-later  gnu <affero> general public {license} {by_fsf}version 3 (?:of the {license} )?{or_later}
lgpl-3.0-or-later  gnu <lesser general> public {license} {by_fsf}version 3 (?:of the {license} )?{or_later}
lgpl-2.1-or-later  gnu <lesser general> public {license} {by_fsf}version 2 1 (?:of the {license} )?{or_later}
lgpl-2.0-or-later  gnu <library general> public {license} {by_fsf}version 2 (?:of the {license} )?{or_later}
gpl-3.0-or-later  <gnu general> public {license} {by_fsf}version 3 (?:of the {license} )?{or_later}
gpl-2.0-or-later  <gnu general> public {license} {by_fsf}version 2 (?:of the {license} )?{or_later}
gpl-3.0-or-later  {under} <gnu general> public {license} (?:{by_fsf})?{v}3(?: 0)? (?:of the {license} )?{or_later}
gpl-2.0-or-later  {under} <gnu general> public {license} (?:{by_fsf})?{v}2(?: 0)? (?:of the {license} )?{or_later}
gpl-3.0  {under} <gnu general> public {license} (?:{by_fsf})?{v}3(?: 0)?
gpl-2.0  {under} <gnu general> public {license} (?:{by_fsf})?{v}2(?: 0)?
apache-2.0  {under} <apache> (?:software )?(?:{license} )?{v}2(?: 0)?
mit  {under} <mit licen>[cs]e
mit  governed by an? <mit style> {license}
bsd  governed by a <bsd style> {license}
isc  {under} <isc licen>[cs]e
public-domain  (?:released|placed|dedicated) (?:in|into|to) the <public domain>
public-domain  this (?:work|file|code|text|image|document) is in the <public domain>
ogl-uk  contains <public sector information> licensed under the open government licence
agpl-3.0  <spdx license identifier> agpl 3 0(?: only)?
agpl-3.0-or-later  <spdx license identifier> agpl 3 0 or later
apache-2.0  <spdx license identifier> apache 2 0
bsd-2-clause  <spdx license identifier> bsd 2 clause
bsd-3-clause  <spdx license identifier> bsd 3 clause
bsd-3-clause-clear  <spdx license identifier> bsd 3 clause clear
gpl-2.0  <spdx license identifier> gpl 2 0(?: only)?
gpl-2.0-or-later  <spdx license identifier> gpl 2 0 or later
gpl-3.0  <spdx license identifier> gpl 3 0(?: only)?
gpl-3.0-or-later  <spdx license identifier> gpl 3 0 or later
isc  <spdx license identifier> isc
mit  <spdx license identifier> mit
mit-0  <spdx license identifier> mit 0
mpl-2.0  <spdx license identifier> mpl 2 0
unlicense  <spdx license identifier> unlicense
zlib  <spdx license identifier> zlib
apache-2.0  <apache org> licenses license 2 0
agpl  <gnu org> licenses agpl
agpl-3.0  <gnu org> licenses agpl 3 0
lgpl  <gnu org> (?:licenses lgpl|copyleft lesser)
lgpl-2.1  <gnu org> licenses (?:old licenses )?lgpl 2 1
lgpl-3.0  <gnu org> licenses lgpl 3 0
gpl  <gnu org> (?:licenses|copyleft) gpl
gpl-2.0  <gnu org> licenses (?:old licenses )?gpl 2 0
gpl-3.0  <gnu org> licenses gpl 3 0
gfdl  <gnu org> (?:licenses|copyleft) fdl
mit  <opensource org> licenses? mit
isc  <opensource org> licenses? isc
bsd-2-clause  <opensource org> licenses? bsd 2 clause
bsd-3-clause  <opensource org> licenses? bsd 3 clause
mpl-2.0  <mozilla org> (?:en us )?mpl 2 0
epl-1.0  <eclipse org> legal epl v10
epl-2.0  <eclipse org> legal epl (?:2 0|v20)
bsl-1.0  <boost org> license 1 0
unlicense  <unlicense org>
odbl  <opendatacommons org> licenses odbl
odc-by  <opendatacommons org> licenses by
pddl  <opendatacommons org> licenses pddl
cc-by  <creativecommons org> licenses by
cc-by-sa  <creativecommons org> licenses by sa
cc-by-nd  <creativecommons org> licenses by nd
cc-by-nc  <creativecommons org> licenses by nc
cc-by-nc-sa  <creativecommons org> licenses by nc sa
cc-by-nc-nd  <creativecommons org> licenses by nc nd
cc0-1.0  <creativecommons org> publicdomain zero
cc-pdm  <creativecommons org> publicdomain mark
no-ai-training  (?:may|must|shall) not be used (?:to|for) <train>(?:ing)? (?:of )?(?:ai|artificial|machine) \\w+
no-ai-training  including (?:those|rights) for <text and data mining>
"""

# Full license names and versioned identifiers.
_NAMES = """
agpl  (?:gnu )?<affero> (?:general public {license}|gpl)
agpl-3.0  (?:gnu )?<affero> (?:general public {license}|gpl) {v}3(?: 0)?
agpl-3.0  <agpl> ?{v}3(?: 0)?
agpl-3.0-or-later  <agpl> ?{v}3(?: 0)? {or_later}
lgpl  (?:gnu )?(?:lesser|library) <general public> {license}
lgpl-2.0  (?:gnu )?<library general> public {license} {v}2(?: 0)?
lgpl-2.1  (?:gnu )?<lesser general> public {license} {v}2 1
lgpl-3.0  (?:gnu )?<lesser general> public {license} {v}3(?: 0)?
lgpl-2.1  <lgpl> ?{v}2 1
lgpl-2.1-or-later  <lgpl> ?{v}2 1 {or_later}
lgpl-3.0  <lgpl> ?{v}3(?: 0)?
lgpl-3.0-or-later  <lgpl> ?{v}3(?: 0)? {or_later}
gpl  <gnu general> public {license}
gpl-2.0  (?:gnu )?<general public> {license} {v}2(?: 0)?
gpl-3.0  (?:gnu )?<general public> {license} {v}3(?: 0)?
gpl-2.0  <gpl> ?{v}2(?: 0)?
gpl-2.0-or-later  <gpl> ?{v}2(?: 0)? {or_later}
gpl-3.0  <gpl> ?{v}3(?: 0)?
gpl-3.0-or-later  <gpl> ?{v}3(?: 0)? {or_later}
gpl  licence <publique générale> gnu
gpl  licencia <pública general> (?:de )?gnu
gfdl  (?:gnu )?<free documentation> {license}
gfdl-1.2  (?:gnu )?<free documentation> {license} {v}1 2
gfdl-1.3  (?:gnu )?<free documentation> {license} {v}1 3
apache  <apache> (?:software )?{license}
apache-1.1  <apache> (?:software )?{license} {v}1 1
apache-2.0  <apache> (?:software )?{license} {v}2(?: 0)?
apache-2.0  <apache> {v}2(?: 0)? {license}
mit  <mit licen>[cs]ed?
mit  <expat licen>[cs]e
mit-0  <mit no attribution>
x11  <x11 licen>[cs]e
isc  <isc licen>[cs]e
bsd  <bsd> (?:style )?{license}d?
0bsd  <bsd> zero clause(?: {license})?
bsd-2-clause  (?:2 clause |two clause |simplified |free)<bsd> {license}
bsd-2-clause  <bsd 2 clause>(?: simplified)?(?: {license})?
bsd-3-clause  (?:3 clause|three clause|new|revised|modified) <bsd> {license}
bsd-3-clause  <bsd 3 clause>(?: new or revised)?(?: {license})?
bsd-4-clause  (?:4 clause|four clause|original|old) <bsd> {license}
bsd-4-clause  <bsd 4 clause>(?: {license})?
mpl  <mozilla public> {license}
mpl-1.1  <mozilla public> {license} {v}1 1
mpl-2.0  <mozilla public> {license} {v}2(?: 0)?
mpl-2.0  <mpl> ?{v}2 0
epl  <eclipse public> {license}
epl-1.0  <eclipse public> {license} {v}1 0
epl-2.0  <eclipse public> {license} {v}2 0
edl-1.0  <eclipse distribution> {license}
cpl-1.0  <common public> {license}
cddl  <common development> and distribution {license}
eupl  <european union public> {license}
eupl-1.1  <eupl> {v}1 1
eupl-1.2  <eupl> {v}1 2
cecill  <cecill>(?: [bc])? (?:free software )?{license}
artistic  <artistic licen>[cs]e {v}1 0
artistic-2.0  <artistic licen>[cs]e {v}2 0
afl  <academic free> {license}
osl  <open software> {license}
ecl  <educational community> {license}
bsl-1.0  <boost software> {license}
zlib  <zlib> (?:libpng )?{license}
psf  <python software foundation> {license}
php  <php licen>[cs]e
ruby  <ruby licen>[cs]e
postgresql  <postgresql licen>[cs]e
openssl  <openssl licen>[cs]e
ncsa  <ncsa open source> {license}
ms-pl  <microsoft public> {license}
ms-rl  <microsoft reciprocal> {license}
apsl  <apple public source> {license}
upl-1.0  <universal permissive> {license}
lppl  <latex project public> {license}
ofl  (?:sil )?<open font> {license}
zpl  <zope public> {license}
w3c  <w3c software> (?:and document )?(?:notice and )?{license}
unicode  <unicode> (?:inc )?{license} (?:agreement|v3)
mulanpsl  <mulan permissive> software {license}
blueoak-1.0.0  <blue oak> model {license}
sspl-1.0  <server side public> {license}
busl-1.1  <business source> {license}
elastic-2.0  <elastic licen>[cs]e {v}2(?: 0)?
polyform  <polyform> (?:{nc}|small business|shield|strict|perimeter) {license}
hippocratic  <hippocratic licen>[cs]e
openrail  (?:creativeml |bigscience )?open ?<rail m>
odbl  (?:open data commons )?<open database> {license}
odc-by  <open data commons> attribution {license}
pddl  <public domain dedication> and {license}
cdla  <community data> {license} agreement
ogl-uk  <open government licence>
etalab  <licence ouverte>
dl-de  <datenlizenz deutschland>
fal  <free art> {license}
opl  <open publication> {license}
cc-by  <creative commons> (?:attribution|by){cc_version}
cc-by-sa  <creative commons> (?:attribution {sa}|by sa){cc_version}
cc-by-nd  <creative commons> (?:attribution {nd}|by nd){cc_version}
cc-by-nc  <creative commons> (?:attribution {nc}|by nc){cc_version}
cc-by-nc-sa  <creative commons> (?:attribution {nc} {sa}|by nc sa){cc_version}
cc-by-nc-nd  <creative commons> (?:attribution {nc} {nd}|by nc nd){cc_version}
cc-by  creative commons <namensnennung>
cc-by-sa  (?:creative commons )?<namensnennung> weitergabe unter gleichen bedingungen
cc-by-nc  (?:creative commons )?<namensnennung> nicht ?kommerziell
cc-by-sa  (?:creative commons )?attribution partage dans les <mêmes conditions>
cc-by-nc  (?:creative commons )?attribution pas d[ ’]<utilisation commerciale>
cc-by-sa  (?:creative commons )?(?:atribución|reconocimiento) <compartir> ?igual
cc-by-nc  (?:creative commons )?(?:atribución|reconocimiento) no ?<comercial>
cc-by  <cc by> [1-4] [05]
cc-by-sa  <cc by sa>{cc_version}
cc-by-nd  <cc by nd>{cc_version}
cc-by-nc  <cc by nc>{cc_version}
cc-by-nc-sa  <cc by nc sa>{cc_version}
cc-by-nc-nd  <cc by nc nd>{cc_version}
cc0-1.0  <cc0> (?:1 0|universal|{license}|public domain)
cc0-1.0  <creative commons> (?:zero|cc0)
classpath-exception  <classpath exception>
gcc-exception  gcc <runtime library exception>
llvm-exception  <llvm exception>s?
"""

_BASE_PHRASES = """
cc-by  <cc by>
gpl  <general public license>
reserved  <all rights reserved>
"""

# Rights-reserved notices and phrases that imply license terms without specifying them.
_HINTS = """
reserved  alle <rechte vorbehalten>
reserved  tous <droits réservés>
reserved  todos los <derechos reservados>
reserved  todos os <direitos reservados>
reserved  tutti i <diritti> (?:sono )?riservati
reserved  alle <rechten voorbehouden>
reserved  wszelkie <prawa zastrzeżone>
some-reserved  <some rights reserved>
copyright  <copyright> (?:c |© ?)?(?:19|20)\\d\\d
copyright  <©> ?(?:19|20)\\d\\d
proprietary  <proprietary and confidential>
proprietary  <confidential and proprietary>
proprietary  for <internal use only>
proprietary  without (?:the )?(?:prior |express )+<written> (?:permission|consent)
eula  <end user licen>[cs]e agreement
non-commercial  for (?:personal (?:and |or )?)?non ?<commercial> (?:use|purposes) only
research-only  for (?:academic |scientific )?<research> (?:use|purposes) only
public-domain  in the <public domain>
creative-commons  <creative commons>
cc0-1.0  <cc0>
agpl  <agpl>
lgpl  <lgpl>
gpl  <gpl>
gfdl  <gfdl>
cddl  <cddl>
odbl  <odbl>
wtfpl  <wtfpl>
unlicense  the <unlicense>
"""


class Rule(NamedTuple):
    """A regex rule, evaluated only on texts that contain its keyword. The priority is at most ``MAX_PRIORITY``."""

    label: str | None
    kind: str
    priority: int
    keyword: str
    pattern: str


def parse_rules(lines: str, kind: str, priority: int) -> list[Rule]:
    """Parse one rule per line, in the format described in the module docstring."""
    rules = []
    for label, template in (
        line.split(maxsplit=1) for line in lines.strip().splitlines()
    ):
        prefix, keyword, suffix = re.split("[<>]", template)
        pattern = re.sub(
            r"\{([a-z_]+)\}",
            lambda match: FRAGMENTS[match[1]],
            prefix + keyword + suffix,
        )
        rules.append(
            Rule(None if label == "-" else label, kind, priority, keyword, pattern)
        )
    return rules


RULES = (
    *parse_rules(_TEXTS, "text", 100),
    *parse_rules(_NEGATIONS, "denial", 95),
    *parse_rules(_NOTICES, "notice", 90),
    *parse_rules(_NAMES, "name", 70),
    *parse_rules(_BASE_PHRASES, BASE, 50),
    *parse_rules(_HINTS, "hint", 30),
)
