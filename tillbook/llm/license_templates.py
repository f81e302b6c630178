"""License names and notice templates used to train the license classifier."""

# Common names, SPDX identifiers and URLs for each license family.
LICENSE_NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "Apache": (
        "Apache License",
        "Apache Licence",
        "Apache Software License",
        "Apache-2.0",
    ),
    "BSD": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "BSL": ("Boost Software License", "Boost Software Licence", "BSL-1.0"),
    "CC-BY": (
        "Creative Commons Attribution",
        "CC BY",
        "CC-BY-4.0",
        "creativecommons.org/licenses/by",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
        "creativecommons.org/licenses/by-nc",
        "creativecommons.org/licenses/by-nc-nd",
        "creativecommons.org/licenses/by-nc-sa",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND",
        "CC-BY-ND-4.0",
        "creativecommons.org/licenses/by-nd",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike",
        "CC BY-SA",
        "CC-BY-SA-4.0",
        "creativecommons.org/licenses/by-sa",
    ),
    "EPL": ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
    "GFDL": ("GNU Free Documentation License", "GNU FDL", "GFDL"),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("ISC License", "ISC Licence", "ISC"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL", "LGPLv3"),
    "MIT": ("MIT License", "MIT Licence", "MIT"),
    "MPL": ("Mozilla Public License", "MPL", "MPL-2.0"),
    "ODbL": ("Open Database License", "ODbL", "ODbL-1.0"),
    "public-domain": (
        "CC0",
        "Creative Commons Zero",
        "Unlicense",
        "creativecommons.org/publicdomain/zero",
    ),
}

# Sentences from the notices that the licenses prescribe, and other standard phrases.
NOTICES = {
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
}

# License grant statements, with a placeholder for the license name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}, Version 2.0.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "This work is licensed under a {} 4.0 International License.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation.",
    "Copyright (c) the authors. All rights reserved. Published under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Text that may surround a notice.
CONTEXT_TEMPLATES = (
    "{}",
    "Notice: {}",
    "(c) 2015 {}",
    "Example Inc. {}",
    "Copyright (c) 2020 the authors. {}",
    "{} Privacy policy.",
    "{} See the terms of use for details.",
)

# Unknown license names with their distinctive words removed. Grants using these match no family.
GENERIC_LICENSE_NAMES = (
    "",
    "License",
    "Licence 1.0",
    "Public License",
    "Software License",
    "agreement",
)

# Synthetic sentences that share vocabulary with notices but do not grant a license.
HARD_NEGATIVES = (
    "She renewed her driving license last week.",
    "The restaurant is licensed to sell wine.",
    "Researchers at MIT released a study under a new title.",
    "Wir fahren mit dem Zug.",
    "The Apache helicopter landed under the trees.",
    "The museum is open to the general public.",
    "All seats are reserved, and human rights matter.",
    "Mozilla released a new version of its browser.",
    "The engine has 1200 cc and was built by hand.",
    "The domain was registered by a public school.",
    "A gnu is a large antelope.",
    "The server runs BSD.",
)
