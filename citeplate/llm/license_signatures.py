"""License signatures, listed in tie-breaking order.

Patterns are matched against normalized text (lowercase words joined by single spaces), so "Apache-2.0" becomes
"apache 2 0". A pattern must match whole words, and every match must contain the signature's keyword as a word.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Detection precedence. When two detections overlap, the one with the higher priority is kept."""

    HINT = 1
    NAME = 2
    VERSION = 3
    WORDING = 4
    DENIAL = 5


class Signature(NamedTuple):
    label: str | None
    """None for a false-positive phrase, which suppresses overlapping detections without adding a label."""
    keyword: str
    pattern: str
    priority: Priority
    is_base: bool = False
    """Whether matches are counted and labeled even when they are suppressed."""


# Macros expanded in the patterns below.
PATTERN_MACROS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<later>": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<published>": "(?:as published by the free software foundation )?(?:either )?",
    "<offered>": "(?:licen[cs]ed|released|distributed|available)",
    "<ccv>": "(?: [1-4] [05])?",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
}

# Each line has a label (or a dash for none), a keyword and a pattern.
_BASE_RULES = """
mit                 mit           mit license
apache              apache        apache license
gpl                 general       general public license
"""

_NEGATION_RULES = """
-                   not           not <offered> under (?:the |an? )?(?:gnu )?[a-z0-9]+
-                   longer        no longer <offered> under (?:the |an? )?(?:gnu )?[a-z0-9]+
-                   compatible    compatible with the (?:gnu )?(?:a?gpl|lgpl|general public|mit|apache|bsd)
-                   incompatible  incompatible with the (?:gnu )?(?:a?gpl|lgpl|general public|mit|apache|bsd)
-                   compatible    (?:a?gpl|lgpl|apache|bsd) compatible
-                   domain        not (?:yet )?in the public domain
-                   conveying     gpl 2 conveying modified versions
"""

_LICENSE_TEXT_RULES = """
mit                 hereby        permission is hereby granted free of charge to any person obtaining a copy
mit                 substantial   shall be included in all copies or substantial portions of the software
x11                 consortium    the name of the x consortium shall not be used in advertising
isc                 hereby        this software for any purpose with or without fee is hereby granted provided
0bsd                hereby        with or without fee is hereby granted the software is provided
bsd                 redistribution redistribution and use in source and binary forms with or without modification
bsd-2-clause        materials     other materials provided with the distribution this software is provided
bsd-3-clause        endorse       may be used to endorse or promote products derived from this software
bsd-4-clause        advertising   all advertising materials mentioning features or use of this software
bsd-3-clause-clear  patent        no express or implied <license>s to any party s patent rights are granted
apache-2.0          compliance    apache <license> <v>2 0 the <license> you may not use this file except in compliance
apache-2.0          apache        <license>d to the apache software foundation asf under one or more contributor
apache-2.0          apache        apache org <license>s <license> 2 0
apache-1.1          apache        this product includes software developed by the apache group
mpl-1.1             mozilla       contents of this file are subject to the mozilla public <license> <v>1 1
mpl-2.0             mpl           if a copy of the mpl was not distributed with this file
mpl-2.0             mozilla       mozilla org mpl 2 0
epl-1.0             eclipse       eclipse org legal epl v10
epl-2.0             eclipse       eclipse org legal epl (?:2 0|v20)
zlib                misrepresented the origin of this software must not be misrepresented
bsl-1.0             organization  free of charge to any person or organization obtaining a copy of the software
bsl-1.0             boost         boost org <license> 1 0 txt
unlicense           unencumbered  free and unencumbered software released into the public domain
cc0-1.0             waived        has waived all copyright and related or neighbou?ring rights
cc0-1.0             publicdomain  creativecommons org publicdomain zero 1 0
cc-pdm              publicdomain  creativecommons org publicdomain mark 1 0
cc-by               creativecommons creativecommons org licenses by [1-4] [05]
cc-by-sa            creativecommons creativecommons org licenses by sa<ccv>
cc-by-nd            creativecommons creativecommons org licenses by nd<ccv>
cc-by-nc            creativecommons creativecommons org licenses by nc<ccv>
cc-by-nc-sa         creativecommons creativecommons org licenses by nc sa<ccv>
cc-by-nc-nd         creativecommons creativecommons org licenses by nc nd<ccv>
json                evil          the software shall be used for good not evil
beerware            beer          you can buy me a beer in return
openssl             openssl       includes software developed by the openssl project
postgresql          agreement     for any purpose without fee and without a written agreement is hereby granted
hpnd                supporting    copyright notice and this permission notice appear in supporting documentation
fsfap               royalty       are permitted in any medium without royalty provided the copyright notice
fsful               unlimited     gives unlimited permission to copy (?:and or )?distribute
artistic-1.0        package       this document is to state the conditions under which a package may be copied
artistic-2.0        package       establishes the terms under which a given free software package may be copied
artistic            perl          under the same terms as perl(?: 5)? itself
ruby                ruby          under the same terms as ruby
gfdl                invariant     with no invariant sections no front cover texts
ofl                 reserved      with reserved font names?
php                 php           this product includes php software freely available
sqlite-blessing     blessing      in place of a legal notice here is a blessing
us-government-work  government    work of the (?:united states|u s) (?:federal )?government
proprietary         unauthorized  unauthorized copying of this file via any medium is strictly prohibited
proprietary         reproduced    no part of this (?:publication|book|document|work|website) may be reproduced
proprietary         rewritten     may not be published broadcast rewritten or redistributed
"""

_VERSION_RULES = """
gpl-1.0             general       (?:gnu )?general public <license> <published><v>1(?: 0)?
gpl-2.0             general       (?:gnu )?general public <license> <published><v>2(?: 0)?
gpl-3.0             general       (?:gnu )?general public <license> <published><v>3(?: 0)?
gpl-2.0-or-later    general       (?:gnu )?general public <license> <published><v>2(?: 0)? <later>
gpl-3.0-or-later    general       (?:gnu )?general public <license> <published><v>3(?: 0)? <later>
gpl-2.0             gpl           gpl <v>2(?: 0)?
gpl-3.0             gpl           gpl <v>3(?: 0)?
gpl-2.0-or-later    gpl           gpl <v>2(?: 0)? <later>
gpl-3.0-or-later    gpl           gpl <v>3(?: 0)? <later>
gpl-2.0             gplv2         gplv2
gpl-3.0             gplv3         gplv3
gpl-2.0-or-later    gplv2         gplv2 <later>
gpl-3.0-or-later    gplv3         gplv3 <later>
lgpl-2.0            library       library general public <license> <published><v>2(?: 0)?(?: <later>)?
lgpl-2.1            lesser        lesser general public <license> <published><v>2(?: 1)?(?: <later>)?
lgpl-3.0            lesser        lesser general public <license> <published><v>3(?: 0)?(?: <later>)?
lgpl-2.0            lgpl          lgpl <v>2 0
lgpl-2.1            lgpl          lgpl <v>2 1
lgpl-3.0            lgpl          lgpl <v>3(?: 0)?
lgpl-2.1            lgplv2        lgplv2 1
lgpl-3.0            lgplv3        lgplv3
agpl-1.0            affero        affero general public <license> <published><v>1(?: 0)?
agpl-3.0            affero        affero general public <license> <published><v>3(?: 0)?(?: <later>)?
agpl-3.0            agpl          agpl <v>3(?: 0)?
agpl-3.0            agplv3        agplv3
gfdl-1.1            documentation free documentation <license> <v>1 1
gfdl-1.2            documentation free documentation <license> <v>1 2
gfdl-1.3            documentation free documentation <license> <v>1 3
gfdl-1.2            gfdl          gfdl <v>1 2
gfdl-1.3            gfdl          gfdl <v>1 3
apache-1.0          apache        apache (?:software )?<license> <v>1 0
apache-1.1          apache        apache (?:software )?<license> <v>1 1
apache-2.0          apache        apache (?:software )?<license> <v>2(?: 0)?
apache-2.0          apache        (?:identifier|under|under the) apache <v>2(?: 0)?
apache-2.0          apache        apache <v>2(?: 0)? <license>d?
mit-0               mit           mit no attribution
mit-0               mit           identifier mit 0
bsd-1-clause        bsd           bsd 1 clause
bsd-2-clause        bsd           bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause        simplified    simplified bsd <license>
bsd-2-clause        freebsd       freebsd <license>
bsd-2-clause-patent bsd           bsd 2 clause (?:plus )?patent
bsd-3-clause        bsd           bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause        bsd           (?:new|modified|revised) bsd <license>
bsd-3-clause-clear  bsd           bsd 3 clause clear|clear bsd <license>
bsd-4-clause        bsd           bsd (?:4|four) clause|(?:4|four) clause bsd
bsd-4-clause        bsd           (?:original|old) bsd <license>
0bsd                bsd           bsd zero clause|zero clause bsd
0bsd                0bsd          0bsd
mpl-1.0             mozilla       mozilla public <license> <v>1 0
mpl-1.1             mozilla       mozilla public <license> <v>1 1
mpl-2.0             mozilla       mozilla public <license> <v>2(?: 0)?
mpl-1.1             mpl           mpl <v>1 1
mpl-2.0             mpl           mpl <v>2 0
epl-1.0             eclipse       eclipse public <license> <v>1 0
epl-2.0             eclipse       eclipse public <license> <v>2 0
epl-1.0             epl           epl <v>1 0
epl-2.0             epl           epl <v>2 0
cpl-1.0             common        common public <license> <v>1 0
cddl-1.0            cddl          cddl <v>1 0
cddl-1.1            cddl          cddl <v>1 1
eupl-1.1            eupl          eupl <v>1 1
eupl-1.2            eupl          eupl <v>1 2
artistic-1.0        artistic      artistic (?:<license> )?<v>1 0
artistic-2.0        artistic      artistic (?:<license> )?<v>2 0
afl-2.1             academic      academic free <license> <v>2 1
afl-3.0             academic      academic free <license> <v>3 0
afl-3.0             afl           afl <v>3 0
osl-2.1             software      open software <license> <v>2 1
osl-3.0             software      open software <license> <v>3 0
osl-3.0             osl           osl <v>3 0
ecl-2.0             educational   educational community <license> <v>2 0
bsl-1.0             bsl           bsl <v>1 0
busl-1.1            busl          busl <v>1 1
sspl-1.0            sspl          sspl <v>1(?: 0)?
elastic-2.0         elastic       elastic <license> <v>2(?: 0)?
ofl-1.1             font          open font <license> <v>1 1
ofl-1.1             ofl           ofl <v>1 1
lppl-1.3            lppl          lppl <v>1 3[abc]?
cecill-2.1          cecill        cecill <v>2 1
cecill-b            cecill        cecill b
cecill-c            cecill        cecill c
php-3.01            php           php <license> <v>3 01
zpl-2.1             zpl           zpl <v>2 1
upl-1.0             upl           upl <v>1 0
apsl-2.0            apsl          apsl <v>2 0
mulanpsl-2.0        mulan         mulan (?:psl|permissive software <license>) <v>2
blueoak-1.0.0       oak           blue oak model <license>(?: <v>1 0 0)?
odbl-1.0            odbl          odbl <v>1 0
cdla-permissive     cdla          cdla permissive(?: [12] 0)?
cdla-sharing        cdla          cdla sharing(?: 1 0)?
ogl-uk-3.0          government    open government <license> <v>3(?: 0)?
ogl-canada          canada        open government <license> canada
cc0-1.0             cc0           cc0(?: 1 0)?
cc0-1.0             commons       creative commons zero
cc-by               cc            cc by<ccv>
cc-by-sa            cc            cc by sa<ccv>
cc-by-nd            cc            cc by nd<ccv>
cc-by-nc            cc            cc by nc<ccv>
cc-by-nc-sa         cc            cc by nc sa<ccv>
cc-by-nc-nd         cc            cc by nc nd<ccv>
cc-by               commons       creative commons attribution<ccv>
cc-by-sa            commons       creative commons attribution share ?alike<ccv>
cc-by-nd            commons       creative commons attribution <nd><ccv>
cc-by-nc            commons       creative commons attribution <nc><ccv>
cc-by-nc-sa         commons       creative commons attribution <nc> share ?alike<ccv>
cc-by-nc-nd         commons       creative commons attribution <nc> <nd><ccv>
cc-by               namensnennung creative commons namensnennung
cc-by-sa            namensnennung creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-nc            namensnennung creative commons namensnennung nicht ?kommerziell
cc-by-sa            partage       creative commons attribution partage dans les mêmes conditions
cc-by-nc            commerciale   creative commons attribution pas d[ ’]utilisation commerciale
cc-by               commons       creative commons (?:atribución|reconocimiento)
cc-by-sa            commons       creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by-nc            commons       creative commons (?:atribución|reconocimiento) no ?comercial
classpath-exception classpath     classpath exception
llvm-exception      llvm          llvm exceptions?
gcc-exception       gcc           gcc runtime library exception
"""

_NAME_RULES = """
mit                 mit           mit (?:x11 |style )?<license>d?
mit                 mit           (?:identifier|<license>d under(?: the)?|opensource org licenses) mit
mit                 expat         expat <license>
mit                 mit           mit lizenz|licencia mit
apache              apache        apache (?:software )?<license>d?
gpl                 general       (?:gnu )?general public <license>
gpl                 gpl           gnu gpl|gpl <license>d?|under (?:the )?gpl
gpl                 publique      licence publique générale
gpl                 licencia      licencia pública general
lgpl                general       (?:lesser|library) general public <license>
lgpl                lgpl          lgpl
agpl                affero        affero (?:general public <license>|gpl)
agpl                agpl          agpl
gfdl                documentation gnu free documentation <license>
gfdl                gfdl          gfdl
bsd                 bsd           bsd (?:style |like )?<license>d?
isc                 isc           isc <license>d?|identifier isc
x11                 x11           x11 <license>
mpl                 mozilla       mozilla public <license>
npl                 netscape      netscape public <license>
epl                 eclipse       eclipse public <license>
edl                 eclipse       eclipse distribution <license>
cpl                 common        common public <license>
cpal                attribution   common public attribution <license>
ipl                 ibm           ibm public <license>
cddl                distribution  common development and distribution <license>
eupl                european      european union public <license>
artistic            artistic      (?:perl|clarified|under the) artistic <license>
afl                 academic      academic free <license>
osl                 software      open software <license>
ecl                 educational   educational community <license>
bsl-1.0             boost         boost software <license>
busl                business      business source <license>
sspl                server        server side public <license>
elastic             elastic       elastic <license>
commons-clause      commons       commons clause
polyform            polyform      polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)
fsl                 functional    functional source <license>
ms-pl               microsoft     microsoft public <license>
ms-rl               microsoft     microsoft reciprocal <license>
apsl                apple         apple public source <license>
upl                 permissive    universal permissive <license>
rpl                 reciprocal    reciprocal public <license>
qpl                 q             q public <license>
ncsa                ncsa          ncsa open source <license>
nasa                nasa          nasa open source agreement
python              python        python software foundation <license>
python              psf           psf <license>
cnri-python         cnri          cnri (?:s )?(?:python (?:1 6 )?|open source )<license>
php                 php           php <license>
ruby                ruby          ruby <license>
postgresql          postgresql    postgresql <license>
openssl             openssl       openssl <license>
openldap            openldap      openldap public <license>
sleepycat           sleepycat     sleepycat <license>
vim                 vim           vim <license>
zpl                 zope          zope public <license>
zlib                zlib          zlib (?:libpng )?<license>|identifier zlib
libpng              libpng        libpng <license>
ftl                 freetype      freetype (?:project )?<license>
curl                curl          curl <license>
unicode             unicode       unicode (?:data files and software )?<license>
w3c                 w3c           w3c (?:software |document |software and document )(?:notice and )?<license>
lppl                latex         latex project public <license>
ofl                 font          open font <license>
cecill              cecill        cecill
cern-ohl            cern          cern (?:ohl|open hardware <license>)
wtfpl               wtfpl         wtfpl
unlicense           unlicense     (?:the|identifier) unlicense|unlicense org
beerware            beerware      beerware
hippocratic         hippocratic   hippocratic <license>
openrail            openrail      openrail
odbl                database      open database <license>
odc-by              commons       open data commons attribution <license>
pddl                dedication    public domain dedication and <license>
cdla                community     community data <license> agreement
ogl                 government    open government <license>
etalab              ouverte       licence ouverte
dl-de               datenlizenz   datenlizenz deutschland
open-game           game          open game <license>
open-publication    publication   open publication <license>
free-art            art           free art <license>|licence art libre
cc-pdm              domain        public domain mark
public-domain       domain        (?:released|placed|dedicated) (?:in|into|to) the public domain
"""

_HINT_RULES = """
creative-commons    commons       creative commons
creative-commons    rights        some rights reserved
public-domain       domain        in the public domain
public-domain       gemeinfrei    gemeinfrei
public-domain       domaine       dans le domaine public
public-domain       dominio       (?:de|en el) dominio público
public-domain       restrictions  no known copyright restrictions
all-rights-reserved rights        all rights reserved
all-rights-reserved vorbehalten   alle rechte vorbehalten
all-rights-reserved droits        tous droits réservés
all-rights-reserved derechos      todos los derechos reservados
all-rights-reserved direitos      todos os direitos reservados
all-rights-reserved diritti       tutti i diritti (?:sono )?riservati
all-rights-reserved voorbehouden  alle rechten voorbehouden
proprietary         proprietary   proprietary and confidential|confidential and proprietary
eula                agreement     end user <license> agreement
non-commercial      only          for (?:personal (?:and )?)?<nc> (?:use|purposes) only
research-only       research      for (?:academic )?research (?:use|purposes) only
by-permission       permission    (?:reprinted|reproduced|used) (?:with|by) (?:kind )?permission
copyright-notice    copyright     copyright (?:c |© )?(?:19|20)[0-9]{2}
"""


def parse(
    table: str, priority: Priority, is_base: bool = False
) -> tuple[Signature, ...]:
    """Expand ``PATTERN_MACROS`` and parse each line (label, keyword, pattern) into a signature."""
    for macro, pattern in PATTERN_MACROS.items():
        table = table.replace(macro, pattern)
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return tuple(
        Signature(None if label == "-" else label, *rest, priority, is_base)
        for label, *rest in rows
    )


SIGNATURES = (
    *parse(_BASE_RULES, Priority.NAME, is_base=True),
    *parse(_NEGATION_RULES, Priority.DENIAL),
    *parse(_LICENSE_TEXT_RULES, Priority.WORDING),
    *parse(_VERSION_RULES, Priority.VERSION),
    *parse(_NAME_RULES, Priority.NAME),
    *parse(_HINT_RULES, Priority.HINT),
)
