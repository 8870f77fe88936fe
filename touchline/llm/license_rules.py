"""Hand-written licence signatures.

Signatures are regular expressions over normalized text (lower case, single spaces, no punctuation), so
``GPL-2.0+`` becomes ``gpl 2 0``. The word in angle brackets is the rule's keyword: every match must contain it.
Versions of a licence share a label; variants that change its permissions, such as ``nc``, have their own.
"""

import re
from dataclasses import dataclass

# Maps each evidence type to (priority when resolving overlaps, confidence).
EVIDENCE_TYPES = {
    "denial": (7, 0.0),
    "tag": (6, 1.0),
    "url": (5, 0.9),
    "wording": (4, 0.95),
    "variant": (3, 0.85),
    "notice": (2, 0.8),
    "name": (1, 0.6),
}

_LICENSE = "licen[sc]e"
_LICENSED_UNDER = "(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_VERSION = "(?:v|v |version )?"
_SPDX_TAG = "<spdx> license identifier"
_OSI_URL = "<opensource> org licenses?"
_GNU_URL = "<gnu> org licenses(?: old licenses)?"
_CC_URL = "<creativecommons> org licenses"
_CC = "creative <commons> attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_ANY_LICENSE_NAME = (
    f"(?:the |an? )?(?:gnu )?(?:(?:lesser |affero )?general public {_LICENSE}|[al]?gpl(?:v[23])?|mit|apache|bsd|cc by"
    f"|creative commons)(?: {_LICENSE})?"
)

_SIGNATURES = f"""
[none]
denial   <not> {_LICENSED_UNDER}{_ANY_LICENSE_NAME}
denial   no <longer> {_LICENSED_UNDER}{_ANY_LICENSE_NAME}
denial   not <covered> by {_ANY_LICENSE_NAME}
denial   <incompatible> with {_ANY_LICENSE_NAME}
denial   <compatible> with {_ANY_LICENSE_NAME}
denial   not (?:yet )?in the public <domain>

[gpl]
tag      {_SPDX_TAG} gpl [123] 0(?: only| or later)?
url      {_GNU_URL} gpl(?: [123] 0)?
url      gnu org <copyleft> gpl
url      {_OSI_URL} gpl(?: [23] 0)?
wording  under the terms of the <gnu> general public {_LICENSE}(?: version [123])? as published by
wording  you should have received a copy of the <gnu> general public {_LICENSE}
wording  is a free <copyleft> {_LICENSE} for software and other kinds of works the licenses
wording  see the <gnu> general public {_LICENSE} for more details
variant  <gnu> general public {_LICENSE} {_VERSION}[123](?: 0)?
variant  (?:gnu )?<gpl> {_VERSION}[123](?: 0)?(?: only| or later)?
variant  (?:gnu )?<gplv2>(?: or later)?
variant  (?:gnu )?<gplv3>(?: or later)?
notice   {_LICENSED_UNDER}<gnu> general public {_LICENSE}
notice   {_LICENSED_UNDER}(?:gnu )?<gpl>
name     gnu <gpl>
name     <gnu> public {_LICENSE}
name     <gnu> general public licence
name     licence publique générale <gnu>
name     licencia pública general (?:de )?<gnu>

[lgpl]
tag      {_SPDX_TAG} lgpl [23] [01](?: only| or later)?
url      {_GNU_URL} lgpl(?: [23] [01])?
url      gnu org <copyleft> lesser
wording  under the terms of the <gnu> (?:lesser|library) general public {_LICENSE} as published by
wording  you should have received a copy of the <gnu> (?:lesser|library) general public {_LICENSE}
variant  (?:gnu )?<lesser> (?:gnu )?general public {_LICENSE}(?: {_VERSION}[23](?: [01])?)?
variant  <gnu> library general public {_LICENSE}
variant  (?:gnu )?lesser (?:gnu )?<gpl>(?: {_VERSION}[23](?: [01])?)?
variant  <lgplv2>(?: 1)?
variant  <lgplv3>
name     <lgpl>

[agpl]
tag      {_SPDX_TAG} agpl [13] 0(?: only| or later)?
url      {_GNU_URL} agpl(?: 3 0)?
wording  under the terms of the gnu <affero> general public {_LICENSE} as published by
wording  ensure <cooperation> with the community in the case of network server software
variant  (?:gnu )?<affero> (?:gnu )?(?:general public {_LICENSE}|gpl)(?: {_VERSION}[13](?: 0)?)?
variant  <agplv3>
name     <agpl>

[gfdl]
tag      {_SPDX_TAG} gfdl 1 [123](?: only| or later)?
url      <gnu> org (?:licenses|copyleft) fdl(?: 1 [123])?
wording  with no <invariant> sections no front cover texts and no back cover texts
variant  <gnu> free documentation {_LICENSE}
variant  <gnu> lizenz für freie dokumentation
name     gnu <fdl>
name     <gfdl>

[gpl-exception]
variant  (?:gplv2|gpl 2 0|gpl)(?: only)? with (?:the )?<classpath> exception
variant  <gcc> runtime library exception
wording  as a special <exception> the copyright holders of this library give you permission to link

[apache]
tag      {_SPDX_TAG} apache [12] [01]
url      <apache> org licenses(?: license [12] [01])?
url      {_OSI_URL} apache [12] [01]
wording  licensed under the <apache> {_LICENSE} version 2 0 the {_LICENSE} you may not use this file
wording  licensed to the <apache> software foundation asf under one or more contributor
wording  this product includes software developed (?:by|at) the <apache> software foundation
variant  <apache> (?:software )?{_LICENSE} {_VERSION}[12](?: [01])?
variant  <apache> {_VERSION}2(?: 0)? {_LICENSE}d?
variant  <asl> 2 0
notice   {_LICENSED_UNDER}<apache>(?: {_LICENSE})?(?: {_VERSION}[12] [01])?
name     <apache> software {_LICENSE}
name     <apache> licence
name     licen(?:ce|cia) <apache>
name     <apache> lizenz

[mit]
tag      {_SPDX_TAG} mit
url      {_OSI_URL} mit(?: license)?
url      <mit> license org
url      <choosealicense> com licenses mit
wording  permission is <hereby> granted free of charge to any person obtaining a copy of this software
wording  this permission notice shall be included in all copies or <substantial> portions of the software
variant  the mit <license> mit
variant  <expat> {_LICENSE}
variant  (?:mit )?<x11> {_LICENSE}
notice   {_LICENSED_UNDER.replace("under", "<under>")}mit(?: {_LICENSE})?
notice   <governed> by an? mit style {_LICENSE}
notice   mit <licensed>
notice   <license> mit
name     mit <licence>
name     mit <lizenz> (?:veröffentlicht|lizenziert)
name     unter der mit <lizenz>
name     <licence> mit
name     <licencia> mit

[mit-0]
tag      {_SPDX_TAG} mit 0
variant  mit no <attribution>(?: {_LICENSE})?

[bsd]
wording  <redistribution> and use in source and binary forms with or without modification are permitted
notice   governed by a <bsd> style {_LICENSE}
notice   {_LICENSED_UNDER}<bsd>(?: style)?(?: {_LICENSE})?
name     <bsd> (?:style )?{_LICENSE}d?
name     licen(?:ce|cia) <bsd>
name     <bsd> lizenz

[bsd-2-clause]
tag      {_SPDX_TAG} bsd 2 clause
url      {_OSI_URL} bsd 2 clause
variant  <bsd> (?:2|two) clause(?: simplified)?(?: {_LICENSE})?
variant  (?:(?:2|two) clause|simplified) <bsd>(?: {_LICENSE})?
name     <freebsd> {_LICENSE}

[bsd-3-clause]
tag      {_SPDX_TAG} bsd 3 clause
url      {_OSI_URL} bsd 3 clause
wording  may (?:not )?be used to <endorse> or promote products derived from this software without specific prior
variant  <bsd> (?:3|three) clause(?: new or revised)?(?: {_LICENSE})?
variant  (?:3|three) clause <bsd>(?: {_LICENSE})?
variant  (?:new|revised|modified) <bsd> {_LICENSE}

[bsd-4-clause]
tag      {_SPDX_TAG} bsd 4 clause
wording  all <advertising> materials mentioning features or use of this software must display
variant  (?:(?:4|four) clause|original) <bsd> {_LICENSE}
variant  <bsd> (?:4|four) clause

[0bsd]
tag      {_SPDX_TAG} 0bsd
variant  <bsd> zero clause(?: {_LICENSE})?
variant  zero clause <bsd>(?: {_LICENSE})?

[isc]
tag      {_SPDX_TAG} isc
url      {_OSI_URL} isc
wording  distribute this software for any purpose with or without fee is <hereby> granted provided that
name     <isc> {_LICENSE}

[zlib]
tag      {_SPDX_TAG} zlib
wording  the origin of this software must not be <misrepresented> you must not claim that you wrote
name     <zlib> (?:libpng )?{_LICENSE}

[boost]
tag      {_SPDX_TAG} bsl 1 0
url      <boost> org license 1 0 txt
wording  permission is <hereby> granted free of charge to any person or organization obtaining a copy
name     <boost> software {_LICENSE}

[mpl]
tag      {_SPDX_TAG} mpl [12] [01]
url      <mozilla> org (?:en us )?mpl(?: [12] [01])?
wording  this source code form is subject to the terms of the <mozilla> public {_LICENSE}
wording  if a copy of the <mpl> was not distributed with this file
variant  <mpl> {_VERSION}[12] [01]
name     <mozilla> public {_LICENSE}

[epl]
tag      {_SPDX_TAG} epl [12] 0
url      <eclipse> org legal epl (?:v[12]0|2 0)
variant  <epl> {_VERSION}[12] 0
name     <eclipse> public {_LICENSE}

[cddl]
tag      {_SPDX_TAG} cddl 1 [01]
wording  <cddl> header start
variant  <cddl> {_VERSION}1 [01]
name     common development and <distribution> {_LICENSE}

[eupl]
tag      {_SPDX_TAG} eupl 1 [012]
variant  <eupl> {_VERSION}1 [012]
notice   {_LICENSED_UNDER}<eupl>
name     <european> union public {_LICENSE}

[cecill]
url      <cecill> info
name     <cecill> (?:[bc] )?{_LICENSE}
name     licence <cecill>

[artistic]
tag      {_SPDX_TAG} artistic [12] 0
wording  under the same terms as (?:the )?<perl> (?:5 programming language system )?itself
variant  <artistic> {_LICENSE} {_VERSION}[12] 0
notice   {_LICENSED_UNDER}(?:perl )?<artistic> {_LICENSE}

[python]
tag      {_SPDX_TAG} (?:python|psf) 2 0
name     <python> software foundation {_LICENSE}
name     <psf> {_LICENSE}

[php]
url      <php> net license
wording  subject to version [23] 0[12]? of the <php> {_LICENSE}

[postgresql]
tag      {_SPDX_TAG} postgresql
name     <postgresql> {_LICENSE}

[openssl]
wording  includes software developed by the <openssl> project for use in the openssl toolkit
name     <openssl> {_LICENSE}

[ncsa]
tag      {_SPDX_TAG} ncsa
name     <ncsa> open source {_LICENSE}

[ms-pl]
tag      {_SPDX_TAG} ms pl
name     <microsoft> public {_LICENSE}

[ms-rl]
tag      {_SPDX_TAG} ms rl
name     microsoft <reciprocal> {_LICENSE}

[afl]
tag      {_SPDX_TAG} afl [123] [012]
name     <academic> free {_LICENSE}

[osl]
tag      {_SPDX_TAG} osl [123] [01]
variant  open software <license> {_VERSION}[123] [01]

[lppl]
url      latex project org <lppl>
name     <latex> project public {_LICENSE}

[ofl]
tag      {_SPDX_TAG} ofl 1 [01]
url      scripts sil org <ofl>
name     (?:sil )?open <font> {_LICENSE}

[upl]
tag      {_SPDX_TAG} upl 1 0
name     universal <permissive> {_LICENSE}

[unlicense]
tag      {_SPDX_TAG} unlicense
url      <unlicense> org
wording  this is free and <unencumbered> software released into the public domain
name     the <unlicense>

[wtfpl]
name     <wtfpl>
name     you want to public <license>

[beerware]
name     beer <ware> {_LICENSE}
wording  this stuff is worth it you can buy me a <beer> in return

[sspl]
tag      {_SPDX_TAG} sspl 1 0
name     <server> side public {_LICENSE}

[busl]
tag      {_SPDX_TAG} busl 1 1
name     business source <license>

[elastic]
tag      {_SPDX_TAG} elastic 2 0
name     <elastic> {_LICENSE}

[commons-clause]
name     <commons> clause {_LICENSE} condition
variant  with (?:the )?<commons> clause

[polyform]
url      <polyformproject> org licenses
name     <polyform> (?:noncommercial|shield|strict|small business|free trial|perimeter) {_LICENSE}

[json]
wording  the software shall be used for good not <evil>

[openrail]
name     (?:creativeml|bigscience|bigcode) open <rail>(?: m)?
name     <openrail>(?: m)?
name     <responsible> ai {_LICENSE}

[llama]
name     <llama> [234](?: [0-9])? community {_LICENSE}

[cc-by]
tag      {_SPDX_TAG} cc by [1-4] [05]
url      {_CC_URL} by(?: [1-4] [05])?
variant  <cc> by [1-4] [05]
variant  {_CC} [1-4] [05](?: international| unported| generic)?
notice   {_LICENSED_UNDER}<cc> by
name     {_CC}(?: {_LICENSE})?
name     creative <commons> (?:by|namensnennung|paternité|atribución|reconocimiento)

[cc-by-sa]
tag      {_SPDX_TAG} cc by sa [1-4] [05]
url      {_CC_URL} by sa(?: [1-4] [05])?
variant  <cc> by sa(?: [1-4] [05])?
variant  {_CC} {_SA}
variant  <attribution> {_SA} [1-4] [05]
variant  creative <commons> by sa
variant  <namensnennung> weitergabe unter gleichen bedingungen
variant  <attribution> partage dans les mêmes conditions
variant  (?:atribución|reconocimiento) <compartirigual>

[cc-by-nd]
tag      {_SPDX_TAG} cc by nd [1-4] [05]
url      {_CC_URL} by nd(?: [1-4] [05])?
variant  <cc> by nd(?: [1-4] [05])?
variant  (?:creative commons )?<attribution> {_ND}
variant  creative <commons> by nd
variant  <namensnennung> keine bearbeitung(?:en)?
variant  <attribution> pas de modification
variant  (?:atribución|reconocimiento) <sinderivadas>

[cc-by-nc]
tag      {_SPDX_TAG} cc by nc [1-4] [05]
url      {_CC_URL} by nc(?: [1-4] [05])?
variant  <cc> by nc(?: [1-4] [05])?
variant  (?:creative commons )?<attribution> {_NC}
variant  creative <commons> by nc
variant  <namensnennung> nicht ?kommerziell
variant  <attribution> pas d[ ’]utilisation commerciale
variant  (?:atribución|reconocimiento) <nocomercial>

[cc-by-nc-sa]
tag      {_SPDX_TAG} cc by nc sa [1-4] [05]
url      {_CC_URL} by nc sa(?: [1-4] [05])?
variant  <cc> by nc sa(?: [1-4] [05])?
variant  (?:creative commons )?<attribution> {_NC} {_SA}
variant  creative <commons> by nc sa
variant  <namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen
variant  <attribution> pas d[ ’]utilisation commerciale partage dans les mêmes conditions
variant  (?:atribución|reconocimiento) <nocomercial> compartirigual

[cc-by-nc-nd]
tag      {_SPDX_TAG} cc by nc nd [1-4] [05]
url      {_CC_URL} by nc nd(?: [1-4] [05])?
variant  <cc> by nc nd(?: [1-4] [05])?
variant  (?:creative commons )?<attribution> {_NC} {_ND}
variant  creative <commons> by nc nd
variant  <namensnennung> nicht ?kommerziell keine bearbeitung(?:en)?
variant  <attribution> pas d[ ’]utilisation commerciale pas de modification
variant  (?:atribución|reconocimiento) <nocomercial> sin(?:derivadas|obraderivada)

[cc0]
tag      {_SPDX_TAG} cc0 1 0
url      <creativecommons> org publicdomain zero(?: 1 0)?
wording  has <waived> all copyright and related or neighbou?ring rights
variant  <cc0> 1 0(?: universal)?(?: public domain dedication)?
name     <cc0>
name     creative <commons> zero

[public-domain]
url      <creativecommons> org publicdomain mark
notice   (?:released|placed|dedicated) (?:in|into|to) the public <domain>
notice   this (?:work|file|code|software|image|text|document) is in the public <domain>
notice   (?:ist|sind) <gemeinfrei>
notice   (?:est|placée?) dans le <domaine> public
notice   (?:es de|está en el) <dominio> público

[odbl]
url      <opendatacommons> org licenses odbl
name     open <database> {_LICENSE}
name     <odbl>

[odc-by]
url      <opendatacommons> org licenses by
name     open data <commons> attribution {_LICENSE}
name     <odc> by

[pddl]
url      <opendatacommons> org licenses pddl
name     public domain <dedication> and {_LICENSE}

[cdla]
name     <community> data {_LICENSE} agreement
variant  <cdla> (?:permissive|sharing)

[open-government]
url      <nationalarchives> gov uk doc open government licence
name     open <government> {_LICENSE}
name     licence <ouverte>
name     <datenlizenz> deutschland

[free-art]
name     free art <license>
name     licence art <libre>

[all-rights-reserved]
name     all rights <reserved>
name     alle rechte <vorbehalten>
name     tous droits <réservés>
name     todos los derechos <reservados>
name     tutti i diritti <riservati>
name     todos os direitos <reservados>
name     alle rechten <voorbehouden>
name     все права <защищены>

[proprietary]
wording  no part of this (?:publication|book|document|work) may be <reproduced>
wording  <unauthorized> (?:copying|reproduction|distribution) of this (?:[^ ]+ ){{1,5}}is (?:strictly )?prohibited
wording  may not be published broadcast rewritten or <redistributed>
notice   <proprietary> and confidential
notice   confidential and <proprietary>
name     end user {_LICENSE} <agreement>

[no-ai-training]
wording  may not be used (?:for|to) train(?:ing)? (?:of )?(?:any )?<artificial> intelligence
notice   rights (?:are )?reserved including (?:those|rights) for text and data <mining>
"""


@dataclass(frozen=True)
class Rule:
    """A licence signature. Every match of ``pattern`` contains ``keyword`` as a whole word."""

    label: str
    evidence: str
    keyword: str
    pattern: str
    is_base: bool = False


def parse_signature(
    label: str, evidence: str, signature: str, is_base: bool = False
) -> Rule:
    """Parse a rule from a pattern whose keyword is enclosed in angle brackets."""
    prefix, keyword, suffix = re.split("[<>]", signature)
    return Rule(label, evidence, keyword, prefix + keyword + suffix, is_base)


# Plain licence names that are always reported, regardless of context.
BASE_RULES = (
    parse_signature("gpl", "name", "<gnu> general public license", is_base=True),
    parse_signature("apache", "name", "<apache> license", is_base=True),
    parse_signature("cc-by", "name", "<cc> by", is_base=True),
    parse_signature("mit", "name", "mit <license>", is_base=True),
)

RULES = BASE_RULES + tuple(
    parse_signature(heading.strip("[]"), *line.split(maxsplit=1))
    for heading, *lines in map(str.splitlines, _SIGNATURES.strip().split("\n\n"))
    for line in lines
)
