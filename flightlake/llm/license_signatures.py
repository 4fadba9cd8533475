"""Hand-written license signatures, as (label, keywords, pattern) tuples.

Patterns run on normalised text: lower-case words separated by single spaces. Only A to Z are
lower-cased, so patterns must list non-ASCII capitals explicitly. Keywords act as a prefilter:
every match must contain at least one, and rarer keywords mean the regex runs on fewer texts.
"""

LICENSE_PATTERN = "licen[cs]e"
_NOT_UNDER_PATTERN = (
    "(?:not|never|no longer) (?:licensed|released|distributed|available) under"
)

# Licenses matched by name only.
NAME_SIGNATURES = (
    ("0bsd", "0bsd bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("aal", "assurance", f"attribution assurance {LICENSE_PATTERN}"),
    ("aladdin", "aladdin", f"aladdin free public {LICENSE_PATTERN}"),
    ("apl-1.0", "adaptive", f"adaptive public {LICENSE_PATTERN}"),
    ("arphic-1999", "arphic", f"arphic public {LICENSE_PATTERN}"),
    ("beerware", "beerware beer", f"beer ?ware {LICENSE_PATTERN}"),
    (
        "bitstream-vera",
        "bitstream",
        f"bitstream vera (?:fonts? )?(?:{LICENSE_PATTERN}|copyright)",
    ),
    ("bittorrent-1.1", "bittorrent", f"bittorrent open source {LICENSE_PATTERN}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE_PATTERN}"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd"),
    (
        "bsd-3-clause",
        "bsd",
        "bsd (?:3|three) clause|(?:(?:3|three) clause|new|revised) bsd",
    ),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:4|four) clause bsd"),
    ("bsl-1.0", "boost", f"boost software {LICENSE_PATTERN}"),
    ("busl-1.1", "business", f"business source {LICENSE_PATTERN}"),
    ("c-uda-1.0", "computational", "computational use of data agreement"),
    ("cal-1.0", "autonomy", f"cryptographic autonomy {LICENSE_PATTERN}"),
    (
        "catosl-1.1",
        "associates",
        f"computer associates trusted open source {LICENSE_PATTERN}",
    ),
    ("cc0-1.0", "cc0 zero", "cc0(?: 1 0)?|(?:cc|creative commons) zero"),
    (
        "cdla-permissive-2.0",
        "permissive",
        f"(?:cdla|data {LICENSE_PATTERN} agreement) permissive",
    ),
    (
        "cdla-sharing-1.0",
        "sharing",
        f"(?:cdla|data {LICENSE_PATTERN} agreement) sharing",
    ),
    ("cecill-b", "cecill", f"cecill b(?: free software)? {LICENSE_PATTERN}"),
    ("cecill-c", "cecill", f"cecill c(?: free software)? {LICENSE_PATTERN}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE_PATTERN})"),
    ("clartistic", "clarified", f"clarified artistic {LICENSE_PATTERN}"),
    ("cnri-python", "cnri", f"cnri (?:python|open source) {LICENSE_PATTERN}"),
    ("condor-1.1", "condor", f"condor public {LICENSE_PATTERN}"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE_PATTERN}"),
    ("cpl-1.0", "common", f"common public {LICENSE_PATTERN}"),
    (
        "cpol-1.02",
        "cpol project",
        f"cpol {LICENSE_PATTERN}|code project open {LICENSE_PATTERN}",
    ),
    ("curl", "curl", f"the curl {LICENSE_PATTERN}"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland (?:– )?zero"),
    ("efl-2.0", "eiffel", f"eiffel forum {LICENSE_PATTERN}"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE_PATTERN}"),
    ("entessa", "entessa", f"entessa public {LICENSE_PATTERN}"),
    ("erlpl-1.1", "erlang", f"erlang public {LICENSE_PATTERN}"),
    ("etalab-2.0", "ouverte", "licence ouverte"),
    ("eudatagrid", "datagrid", f"eu datagrid software {LICENSE_PATTERN}"),
    ("frameworx-1.0", "frameworx", f"frameworx open {LICENSE_PATTERN}"),
    ("freeimage", "freeimage", f"freeimage public {LICENSE_PATTERN}"),
    ("fsl-1.1", "functional", f"functional source {LICENSE_PATTERN}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE_PATTERN}"),
    ("gsoap-1.3b", "gsoap", f"gsoap public {LICENSE_PATTERN}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE_PATTERN}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("icu", "icu", f"the icu {LICENSE_PATTERN}"),
    ("ijg", "jpeg ijg", f"(?:independent jpeg group(?: s)?|ijg) {LICENSE_PATTERN}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE_PATTERN}"),
    ("interbase-1.0", "interbase", f"interbase public {LICENSE_PATTERN}"),
    ("ipa", "ipa", f"ipa font {LICENSE_PATTERN}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE_PATTERN}"),
    ("isc", "isc", f"isc {LICENSE_PATTERN}d?"),
    ("json", "json", f"the json {LICENSE_PATTERN}"),
    ("lal-1.3", "art", f"free art {LICENSE_PATTERN}|licence art libre"),
    ("liliq", "liliq libre", "liliq [pr]|licence libre du qu[eéÉ]bec"),
    ("llama", "llama", f"llama (?:[0-9] ){{1,2}}community {LICENSE_PATTERN}"),
    ("lpl-1.02", "lucent", f"lucent public {LICENSE_PATTERN}"),
    ("miros", "miros", f"miros {LICENSE_PATTERN}"),
    (
        "mit",
        "mit expat",
        f"(?:mit|expat) (?:style )?{LICENSE_PATTERN}d?|{LICENSE_PATTERN}(?:d under)? mit",
    ),
    ("mit-0", "attribution", "mit no attribution"),
    ("motosoto", "motosoto", f"motosoto open source {LICENSE_PATTERN}"),
    ("ms-lpl", "microsoft", f"microsoft limited public {LICENSE_PATTERN}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE_PATTERN}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE_PATTERN}"),
    ("mulanpsl-2.0", "mulan", f"mulan (?:psl|permissive software {LICENSE_PATTERN})"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE_PATTERN}"),
    ("ngpl", "nethack", f"nethack general public {LICENSE_PATTERN}"),
    (
        "nlod",
        "norwegian norsk",
        f"norwegian {LICENSE_PATTERN} for open|norsk lisens for offentlige data",
    ),
    ("nokia", "nokia", f"nokia open source {LICENSE_PATTERN}"),
    ("npl", "netscape", f"netscape public {LICENSE_PATTERN}"),
    ("o-uda-1.0", "agreement", "open use of data agreement"),
    ("oclc-2.0", "oclc", f"oclc research public {LICENSE_PATTERN}"),
    (
        "odc-by-1.0",
        "odc commons",
        f"odc by|open data commons attribution {LICENSE_PATTERN}",
    ),
    ("ogl-canada-2.0", "canada", f"open government {LICENSE_PATTERN} (?:– )?canada"),
    ("ogtsl", "suite", f"open group test suite {LICENSE_PATTERN}"),
    ("oldap", "openldap", f"openldap public {LICENSE_PATTERN}"),
    ("openrail", "openrail rail", f"openrail(?: m)?|open rail (?:m|{LICENSE_PATTERN})"),
    ("openssl", "openssl", f"openssl {LICENSE_PATTERN}"),
    ("opl-uk-3.0", "parliament", f"open parliament {LICENSE_PATTERN}"),
    ("opubl-1.0", "publication", f"open publication {LICENSE_PATTERN}"),
    ("parity", "parity", f"parity public {LICENSE_PATTERN}"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE_PATTERN}"),
    ("php-3.01", "php", f"php {LICENSE_PATTERN}"),
    ("polyform-noncommercial-1.0.0", "polyform", "polyform non ?commercial"),
    ("polyform-small-business-1.0.0", "polyform", "polyform small business"),
    ("postgresql", "postgresql", f"postgresql {LICENSE_PATTERN}"),
    ("psf-2.0", "psf python", f"(?:psf|python software foundation) {LICENSE_PATTERN}"),
    ("qpl-1.0", "q qpl", f"(?:q public|qpl) {LICENSE_PATTERN}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE_PATTERN}"),
    ("rpsl-1.0", "realnetworks", f"realnetworks public source {LICENSE_PATTERN}"),
    ("rscpl", "ricoh", f"ricoh source code public {LICENSE_PATTERN}"),
    ("ruby", "ruby", f"ruby(?: s)? {LICENSE_PATTERN}|same terms as ruby(?: itself)?"),
    ("sendmail", "sendmail", f"sendmail {LICENSE_PATTERN}"),
    ("sgi-b", "sgi", f"sgi free software {LICENSE_PATTERN} b"),
    ("shl", "solderpad", f"solderpad hardware {LICENSE_PATTERN}"),
    ("sissl", "standards", f"sun industry standards source {LICENSE_PATTERN}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE_PATTERN}"),
    ("spl-1.0", "sun", f"sun public {LICENSE_PATTERN}"),
    ("sspl-1.0", "sspl server", f"sspl|server side public {LICENSE_PATTERN}"),
    ("tapr-ohl-1.0", "tapr", f"tapr open hardware {LICENSE_PATTERN}"),
    ("tcl", "tcl", f"tcl(?: tk)? {LICENSE_PATTERN}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE_PATTERN}(?: agreement| v3)?"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE_PATTERN}"),
    ("vim", "vim", f"vim {LICENSE_PATTERN}|same terms as vim(?: itself)?"),
    ("vsl-1.0", "vovida", f"vovida software {LICENSE_PATTERN}"),
    ("w3c", "w3c", f"w3c (?:software|document) (?:notice and )?{LICENSE_PATTERN}"),
    ("watcom-1.0", "watcom", f"open watcom public {LICENSE_PATTERN}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{LICENSE_PATTERN}"),
    ("x11", "x11", f"x11 {LICENSE_PATTERN}"),
    ("xfree86-1.1", "xfree86", f"xfree86 (?:1 1 )?{LICENSE_PATTERN}"),
    ("ypl", "yahoo", f"yahoo public {LICENSE_PATTERN}"),
    ("zimbra", "zimbra", f"zimbra public {LICENSE_PATTERN}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE_PATTERN}"),
)

# Excerpts from license texts, and notices that restrict usage rights.
TEXT_SIGNATURES = (
    (
        "agpl",
        "remotely",
        "all users interacting with it remotely through a computer network",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "blueoak-1.0.0",
        "everyone",
        "gives everyone as much permission to work with this software",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software",
    ),
    (
        "busl-1.1",
        "production",
        "redistribute and make non production use of the licensed work",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("cddl", "cddl", "include this cddl header in each file"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2.0",
        "hosted",
        "provide the software to third parties as a hosted or managed",
    ),
    (
        "eupl",
        "eupl",
        "approved by the european commission (?:– )?subsequent versions of the eupl",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is",
    ),
    ("fsfap", "royalty", "modification are permitted in any medium without royalty"),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy distribute and modify it",
    ),
    ("fsfullr", "unlimited", "gives unlimited permission to copy and or distribute it"),
    (
        "gfdl",
        "invariant",
        "with (?:no invariant sections|the invariant sections being)",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "hpnd",
        "publicity",
        "not be used in advertising or publicity pertaining to distribution",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "no-derivatives",
        "verbatim",
        "verbatim copying and distribution of this entire [^ ]+",
    ),
    (
        "no-redistribution",
        "redistributed",
        "(?:may|must) not be (?:resold or )?redistributed",
    ),
    ("no-redistribution", "redistribution", "not for (?:public )?redistribution"),
    (
        "no-training",
        "mining",
        "text and data mining (?:is prohibited|rights (?:are )?reserved)",
    ),
    (
        "no-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine)",
    ),
    ("no-training", "44b", "text und data mining (?:[^ ]+ ){0,5}44b urhg"),
    (
        "no-training",
        "scraping",
        "scraping (?:[^ ]+ ){0,8}is (?:strictly |expressly )?prohibited",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "for non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "personal",
        "for (?:your )?personal (?:and )?non ?commercial use only",
    ),
    (
        "non-commercial",
        "commercial",
        "commercial use is (?:strictly )?(?:prohibited|forbidden)",
    ),
    ("non-commercial", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "openssl",
        "openssl",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "perl",
        "perl",
        "under the same terms as (?:perl|the perl 5 programming language system)",
    ),
    ("php-3.01", "php", "this product includes php software freely available from"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "internal", "for internal use only"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|use) (?:[^ ]+ ){0,12}prohibited",
    ),
    ("proprietary", "sold", "(?:software|product|application) is licensed not sold"),
    (
        "proprietary",
        "secrets",
        "contains? (?:valuable |confidential )?trade secrets of",
    ),
    ("proprietary", "unpublished", "unpublished proprietary source code"),
    ("psf-2.0", "python", "agreement is between the python software foundation"),
    (
        "public-domain",
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
    (
        "public-domain",
        "copyright",
        "not subject to copyright protection in the united states",
    ),
    ("reserved", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "reserved",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("reserved", "whole", "reproduction in whole or in part (?:[^ ]+ ){0,8}prohibited"),
    ("reserved", "reprinted", "reprinted (?:with|by) (?:kind )?permission (?:of|from)"),
    (
        "reserved",
        "nachdruck",
        "nachdruck (?:auch auszugsweise )?(?:verboten|nur mit genehmigung)",
    ),
    ("reserved", "interdite", "reproduction (?:[^ ]+ ){0,8}interdite"),
    ("reserved", "prohibida", "prohibida (?:la|su) reproducci[oóÓ]n"),
    ("reserved", "riproduzione", "riproduzione (?:riservata|vietata)"),
    (
        "sleepycat",
        "accompanied",
        "must be accompanied by information on how to obtain complete",
    ),
    (
        "sspl-1.0",
        "download",
        "make the service source code available via network download",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "upl-1.0",
        "licensable",
        "any and all patent rights owned or freely licensable by each",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# URLs where licenses are published.
URL_SIGNATURES = (
    ("agpl-3.0", "gnu", "gnu org licenses agpl 3 0"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apsl", "apsl", "opensource apple com apsl"),
    (
        "artistic-2.0",
        "perlfoundation",
        "perlfoundation org artistic license (?:2 0|20)",
    ),
    ("blueoak-1.0.0", "blueoakcouncil", "blueoakcouncil org license 1 0 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("busl-1.1", "bsl11", "mariadb com bsl11"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cdla-permissive-2.0", "cdla", "cdla (?:dev|io) permissive 2 0"),
    ("cecill", "cecill", "cecill info licences"),
    ("curl", "curl", "curl (?:haxx )?se docs copyright"),
    ("dl-de-by-2.0", "govdata", "govdata de dl de by 2 0"),
    ("elastic-2.0", "elastic", "elastic co licensing elastic license"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:v20|2 0)"),
    ("eupl", "joinup", "joinup ec europa eu (?:collection|software page) eupl"),
    ("gfdl-1.3", "fdl", "gnu org licenses fdl 1 3"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gutenberg", "gutenberg", "gutenberg org (?:policy )?license"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("lal-1.3", "artlibre", "artlibre org licence lal"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "mit", "mit license org"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("mulanpsl-2.0", "coscl", "license coscl org cn mulanpsl2"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("ogl-3.0", "gov", "nationalarchives gov uk doc open government licence version 3"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("php-3.01", "php", "php net license 3 01"),
    ("postgresql", "postgresql", "postgresql org about licence"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unicode", "unicode", "unicode org (?:copyright|license)"),
    ("unlicense", "unlicense", "unlicense org"),
    ("upl-1.0", "upl", "oss oracle com licenses upl"),
    ("w3c", "w3", "w3 org consortium legal (?:[0-9]{4} )?copyright software"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("zlib", "zlib", "zlib net zlib license"),
)

# Short boilerplate phrases in several languages, less specific than a license name.
MENTION_SIGNATURES = (
    ("bsd", "bsd", f"bsd (?:style )?{LICENSE_PATTERN}d?"),
    ("cc", "creative", "creative commons"),
    ("copyright", "copyright ©", "(?:copyright(?: c| ©)?|©) (?:19|20)[0-9]{2}"),
    ("copyright", "crown", "crown copyright"),
    ("copyright", "urheberrechtlich", "urheberrechtlich gesch(?:[üÜ]|ue)tzt"),
    ("copyright", "protected", "protected by (?:international )?copyright"),
    ("proprietary", "agreement", f"end user {LICENSE_PATTERN} agreement"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio público"),
    ("public-domain", "pubblico", "(?:di|nel) pubblico dominio"),
    ("public-domain", "domein", "in het publieke? domein"),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    ("reserved", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "prawa", "wszelkie prawa zastrze[zżŻ]one"),
    ("reserved", "vyhrazena", "v[sšŠ]echna pr[aáÁ]va vyhrazena"),
    ("reserved", "fenntartva", "minden jog fenntartva"),
    ("reserved", "drepturile", "toate drepturile (?:sunt )?rezervate"),
    ("reserved", "oikeudet", "kaikki oikeudet pid[äÄ]tet[äÄ][äÄ]n"),
    ("reserved", "rettigheder", "alle rettigheder forbehold(?:es|t)"),
    ("reserved", "rettigheter", "alle rettigheter (?:reservert|forbeholdt)"),
    ("reserved", "rättigheter", "alla rättigheter (?:förbehållna|reserverade)"),
    ("reserved", "saklıdır", "(?:tüm hakları|her hakkı) saklıdır"),
    ("reserved", "защищены", "[Вв]се права защищены"),
    ("some-reserved", "reserved", "some rights reserved"),
)

# Negations and other false positives: phrases that mention a license without granting it.
NEGATION_SIGNATURES = (
    (
        None,
        "under",
        f"{_NOT_UNDER_PATTERN} (?:the terms of )?(?:the |an? )?(?:gnu )?[^ ]+",
    ),
    (None, "domain", "(?:not|never|no longer) (?:yet )?in the public domain"),
    (None, "cc", "cc by (?:e ?mail|fax|post|mistake)"),
    (
        None,
        "compatible incompatible",
        "(?:in)?compatible with the (?:gnu [al]?gpl|[al]?gpl)",
    ),
    (
        None,
        "domain",
        "(?:information|facts?) (?:is |are )?already in the public domain",
    ),
)
