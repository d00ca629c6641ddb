"""Finding license statements in texts, with DataFrame functions only.

Each license template is looked for in windows over a text's words, each overlapping the next
and long enough for that template. What counts is how many of its word runs stand in the window.
Where statements of several licenses would fit the same words, the one that explains most of
them is reported.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WIDTH = 5
CONTAINED = 0.8
#: Word runs from one window to the next, as a share of the template's runs and at least. A window is twice as long.
STEP = 1.25
LEAST_STEP = 8
#: Whole license texts, each in a file with the license's name.
FULL_TEXTS = Path(__file__).with_name("license_texts")

#: License statements and the opening notices of common licenses.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 2 as published by the Free Software Foundation.",
    ),
    (
        "LGPL-2.1",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions:",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    (
        "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    (
        "CC-BY-NC-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
        "License.",
    ),
    (
        "CC-BY-NC-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
        "License.",
    ),
]


def word_runs(text: Column) -> Column:
    """Hashes of the runs of WIDTH words in order; case and punctuation do not count."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def runs(known: Column) -> Column:
        starts = F.when(F.size(known) >= WIDTH, F.sequence(F.lit(1), F.size(known) - WIDTH + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda k: F.xxhash64(F.slice(known, k, WIDTH)))

    # A list of one: what stands in it is computed once for each text, not once for each run.
    return F.flatten(F.transform(F.array(F.coalesce(hashes, F.array().cast("array<bigint>"))), runs))


def template_runs(templates: DataFrame) -> DataFrame:
    """(template, license, n_runs, step, run) for each different run of each (license, text)."""
    runs = templates.select("license", F.xxhash64("license", "text").alias("template"), word_runs(F.col("text")).alias("runs"))
    step = F.greatest(F.lit(LEAST_STEP), F.ceil(F.size("runs") * STEP)).alias("step")
    different = F.array_distinct("runs")
    return runs.select("template", "license", F.size(different).alias("n_runs"), step, F.explode(different).alias("run"))


def scan_licenses(df: DataFrame, templates: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, license, contained, first_run) for each license of which a text holds at least CONTAINED.

    templates has license and text; a template under WIDTH words is never found. Other text
    around a statement does not matter. Of licenses found in the same words, such as versions of one notice, the one with most
    runs there counts. contained is the highest share found and first_run the word at which that
    statement starts. Texts that are NULL, empty or free of statements give no rows; rows that
    repeat an id are taken together.
    """
    known = template_runs(templates)
    runs = df.select(F.col(f"`{id_col}`").alias("id"), F.posexplode(word_runs(F.col(f"`{text}`"))).alias("at", "run"))
    hits = runs.join(F.broadcast(known), "run")

    last = F.floor(F.col("at") / F.col("step"))
    parts = F.explode(F.sequence(F.greatest(last - 1, F.lit(0)), last)).alias("part")
    in_window = hits.select("id", "license", "template", "n_runs", "at", "run", parts)
    window = ["id", "license", "template", "part"]
    counts = in_window.groupBy(*window, "n_runs").agg(F.size(F.collect_set("run")).alias("n"), F.collect_set("at").alias("places"))
    stated = counts.withColumn("contained", F.col("n") / F.col("n_runs")).filter(F.col("contained") >= CONTAINED)

    placed = stated.select(*window, "contained", F.struct("n", "contained").alias("fit"), F.explode("places").alias("at"))
    best = F.max("fit").over(Window.partitionBy("id", "at"))
    won = F.avg((F.col("fit") == F.col("best")).cast("int")).alias("won")
    shares = placed.withColumn("best", best).groupBy(*window, "contained").agg(won, F.min("at").alias("first_run"))
    first = F.min(F.struct((-F.col("contained")).alias("c"), "first_run")).alias("first")
    kept = shares.filter("won >= 0.5").groupBy("id", "license").agg(first)
    return kept.select(F.col("id").alias(id_col), "license", (-F.col("first.c")).alias("contained"), "first.first_run")


def license_templates(spark: SparkSession) -> DataFrame:
    """The statements above and the whole texts of common licenses."""
    full = [(path.stem, path.read_text("utf-8")) for path in sorted(FULL_TEXTS.glob("*.txt"))]
    return spark.createDataFrame(TEMPLATES + full, "license string, text string")


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document states."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"), license_templates(spark))
