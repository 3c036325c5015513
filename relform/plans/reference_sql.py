"""Reference SQL (DuckDB dialect) stating what several jobs return.

Tests run each statement over the raw tables registered as views under their own
names and compare the result with the Spark job.  The statements restate the
definitions directly (window functions over the whole table, plain GROUP BY),
which is fine for checking results on small inputs; the Spark jobs are written
to scale.
"""

from __future__ import annotations

# Unicode whitespace as Python's str.isspace() sees it (RE2 syntax).
WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NA = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', "
      "'<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")
NUMERAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _clean(x: str) -> str:
    return _strip(f"CASE WHEN {x} IN ({NA}) THEN NULL ELSE {x} END")


def _int_trunc(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) "
            f"WHEN regexp_full_match({x}, '{NUMERAL}') THEN TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS BIGINT) END")


_CLEAN_LINES = (
    "cl AS (SELECT src_line, "
    + ", ".join(f"{_clean(c)} AS {c}" for c in (
        "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
        "customer_id", "country"))
    + " FROM (SELECT DISTINCT * FROM invoice_rows) r)"
)

TYPED_LINES_CTE = (
    "WITH " + _CLEAN_LINES + ", typed AS (SELECT src_line, invoice_no, stock_code, description, "
    + _int_trunc("quantity") + " AS quantity, "
    + "CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
      "THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_date, "
    + f"CASE WHEN regexp_full_match(unit_price, '{NUMERAL}') THEN TRY_CAST(unit_price AS DOUBLE) END AS unit_price, "
    + _int_trunc("customer_id") + " AS customer_id, country FROM cl), "
    "kept AS (SELECT * FROM typed WHERE customer_id IS NOT NULL)"
)

SALES_TYPED_LINES_SQL = TYPED_LINES_CTE + " SELECT * FROM typed"

SALES_COUNTRIES_SQL = TYPED_LINES_CTE + """
SELECT row_number() OVER (ORDER BY country) AS country_id, country AS country_name
FROM (SELECT DISTINCT country FROM kept WHERE country IS NOT NULL)"""

SALES_CUSTOMERS_SQL = TYPED_LINES_CTE + """,
countries AS (SELECT row_number() OVER (ORDER BY country) AS country_id, country
              FROM (SELECT DISTINCT country FROM kept WHERE country IS NOT NULL)),
firsts AS (SELECT customer_id, arg_min(struct_pack(c := country), src_line).c AS country
           FROM kept GROUP BY customer_id)
SELECT f.customer_id, c.country_id FROM firsts f LEFT JOIN countries c ON f.country = c.country"""

SALES_PRODUCTS_SQL = TYPED_LINES_CTE + """,
counts AS (SELECT stock_code, description, count(*) AS n FROM kept
           WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS r FROM counts)
SELECT k.stock_code, r.description
FROM (SELECT DISTINCT stock_code FROM kept WHERE stock_code IS NOT NULL) k
LEFT JOIN ranked r ON r.stock_code = k.stock_code AND r.r = 1"""

SALES_INVOICES_SQL = TYPED_LINES_CTE + """
SELECT invoice_no, arg_min(struct_pack(c := customer_id, d := invoice_date), src_line).c AS customer_id,
       strftime(arg_min(struct_pack(c := customer_id, d := invoice_date), src_line).d, '%Y-%m-%d %H:%M:%S') AS invoice_date
FROM kept WHERE invoice_no IS NOT NULL GROUP BY invoice_no"""

SALES_INVOICE_ITEMS_SQL = TYPED_LINES_CTE + """
SELECT row_number() OVER (ORDER BY src_line) AS item_id, invoice_no, stock_code, quantity, unit_price FROM kept"""

SALES_LINE_KEY_CHECK_SQL = TYPED_LINES_CTE + """,
per AS (SELECT invoice_no, stock_code, count(*) AS n FROM kept GROUP BY ALL)
SELECT coalesce(sum(n), 0)::BIGINT AS n_lines, count(*) AS n_keys, count(*) FILTER (WHERE n > 1) AS n_repeated_keys FROM per"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = TYPED_LINES_CTE + """
SELECT customer_id, count(DISTINCT country) AS n_countries,
       arg_min(struct_pack(c := country), src_line).c AS kept_country, count(*) AS n_lines
FROM kept GROUP BY customer_id HAVING count(DISTINCT country) >= 2"""

SALES_REJECTED_LINES_SQL = TYPED_LINES_CTE + """
SELECT c.src_line, 'no_customer' AS reason FROM cl c JOIN typed t USING (src_line) WHERE t.customer_id IS NULL
UNION ALL SELECT c.src_line, 'bad_quantity' FROM cl c JOIN typed t USING (src_line) WHERE c.quantity IS NOT NULL AND t.quantity IS NULL
UNION ALL SELECT c.src_line, 'bad_price' FROM cl c JOIN typed t USING (src_line) WHERE c.unit_price IS NOT NULL AND t.unit_price IS NULL
UNION ALL SELECT c.src_line, 'bad_date' FROM cl c JOIN typed t USING (src_line) WHERE c.invoice_date IS NOT NULL AND t.invoice_date IS NULL"""

DEDUP_INVOICE_LINES_SQL = """
SELECT min(src_line) AS src_line, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country
FROM invoice_rows GROUP BY ALL"""


# ---------------------------------------------------------------- catalog

def _items(c: str) -> str:
    """Cleaned non-empty items of a comma list, in order, as a list."""
    collapsed = f"trim(regexp_replace(x, '{WS}+', ' ', 'g'))"
    return (f"list_filter(list_transform(string_split(coalesce(\"{c}\", ''), ','), lambda x: {collapsed}), "
            f"lambda x: x <> '')")


_KEYED = "keyed AS (SELECT * FROM title_rows WHERE show_id IS NOT NULL)"


def _sorted_dim(id_col: str, name_col: str, cols: tuple[str, ...]) -> str:
    unions = " UNION ".join(f"SELECT unnest({_items(c)}) AS v FROM keyed" for c in cols)
    return (f"WITH {_KEYED}, vals AS (SELECT DISTINCT v FROM ({unions})) "
            f"SELECT row_number() OVER (ORDER BY v) AS {id_col}, v AS {name_col} FROM vals")


CATALOG_COUNTRIES_SQL = _sorted_dim("id_pais", "nombre", ("country",))
CATALOG_GENRES_SQL = _sorted_dim("id_genero", "nombre", ("listed_in",))
CATALOG_PEOPLE_SQL = _sorted_dim("id_persona", "nombre_completo", ("director", "cast"))


def _first_seen_dim(source: str, id_col: str, name_col: str) -> str:
    v = f"nullif({_strip(source)}, '')"
    return (f"WITH {_KEYED}, f AS (SELECT {v} AS v, min(src_line) AS s FROM keyed WHERE {v} IS NOT NULL GROUP BY 1) "
            f"SELECT row_number() OVER (ORDER BY s) AS {id_col}, v AS {name_col}")


CATALOG_TYPES_SQL = _first_seen_dim("type", "id_tipo", "nombre_tipo") + (
    ", CASE WHEN v = 'Movie' THEN 'Película' ELSE 'Serie de TV' END AS descripcion FROM f")

CATALOG_RATINGS_SQL = _first_seen_dim("rating", "id_clasificacion", "codigo") + """,
  CASE v WHEN 'G' THEN 'General Audiences' WHEN 'PG' THEN 'Parental Guidance' WHEN 'PG-13' THEN 'Parents Cautioned'
  WHEN 'R' THEN 'Restricted' WHEN 'NC-17' THEN 'Adults Only' WHEN 'TV-Y' THEN 'All Children'
  WHEN 'TV-Y7' THEN 'Older Children' WHEN 'TV-G' THEN 'General Audience' WHEN 'TV-PG' THEN 'Parental Guidance'
  WHEN 'TV-14' THEN 'Parents Strongly Cautioned' WHEN 'TV-MA' THEN 'Mature Audience' WHEN 'NR' THEN 'Not Rated'
  WHEN 'UR' THEN 'Unrated' ELSE 'Sin descripción' END AS descripcion FROM f"""

SPLIT_LIST_ITEMS_SQL = " UNION ALL ".join(
    f"SELECT src_line, '{c}' AS list_name, CAST(generate_subscripts(l, 1) AS INTEGER) AS pos, unnest(l) AS item "
    f"FROM (SELECT src_line, {_items(c)} AS l FROM title_rows)"
    for c in ("director", "cast", "country", "listed_in")
)

TITLE_GENRES_SQL = f"""WITH {_KEYED},
t AS (SELECT row_number() OVER (ORDER BY src_line) AS id_titulo, {_items('listed_in')} AS l FROM keyed),
g AS ({_sorted_dim('id_genero', 'nombre', ('listed_in',)).replace('WITH ' + _KEYED + ', ', 'WITH ')})
SELECT DISTINCT t.id_titulo, g.id_genero FROM (SELECT id_titulo, unnest(l) AS v FROM t) t JOIN g ON g.nombre = t.v"""


def _collapse(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'))"


_DATE = (
    "coalesce(try_strptime({c}, '%B %d, %Y'), try_strptime({c}, '%b %d, %Y'), "
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({c}, '%Y-%m-%d') END)::DATE"
)

# Numbered keyed title rows with every cleaned field and the four item lists.
TITLES_CTE = f"""WITH {_KEYED},
base AS (
  SELECT row_number() OVER (ORDER BY src_line) AS id_titulo, src_line,
    {_strip('show_id')} AS show_id,
    nullif({_strip('type')}, '') AS type_code,
    nullif({_strip('rating')}, '') AS rating_code,
    coalesce({_strip('title')}, 'Sin título') AS titulo,
    {_DATE.format(c=_collapse('date_added'))} AS fecha_agregado,
    release_year AS anio_estreno,
    string_split({_collapse('duration')}, ' ') AS dur,
    {_strip('description')} AS descripcion,
    {_items('director')} AS directors, {_items('cast')} AS cast_list,
    {_items('country')} AS countries, {_items('listed_in')} AS genres
  FROM keyed),
types AS (SELECT row_number() OVER (ORDER BY min(src_line)) AS id_tipo, type_code AS nombre_tipo
          FROM base WHERE type_code IS NOT NULL GROUP BY type_code),
ratings AS (SELECT row_number() OVER (ORDER BY min(src_line)) AS id_clasificacion, rating_code AS codigo
            FROM base WHERE rating_code IS NOT NULL GROUP BY rating_code),
people AS (SELECT row_number() OVER (ORDER BY v) AS id_persona, v AS nombre_completo FROM (
           SELECT DISTINCT v FROM (SELECT unnest(directors) AS v FROM base UNION ALL SELECT unnest(cast_list) FROM base))),
pais AS (SELECT row_number() OVER (ORDER BY v) AS id_pais, v AS nombre FROM (SELECT DISTINCT unnest(countries) AS v FROM base)),
titles AS (
  SELECT b.id_titulo, b.show_id, t.id_tipo, r.id_clasificacion, b.titulo, b.fecha_agregado, b.anio_estreno,
    CASE WHEN len(dur) >= 2 AND regexp_full_match(dur[1], '[+-]?[0-9]+') THEN TRY_CAST(dur[1] AS INTEGER) END AS duracion_valor,
    CASE WHEN len(dur) >= 2 AND regexp_full_match(dur[1], '[+-]?[0-9]+') AND TRY_CAST(dur[1] AS INTEGER) IS NOT NULL THEN
      CASE WHEN starts_with(lower(dur[2]), 'min') THEN 'min' ELSE upper(dur[2][1]) || lower(dur[2][2:]) END END AS duracion_unidad,
    b.descripcion
  FROM base b LEFT JOIN types t ON t.nombre_tipo = b.type_code LEFT JOIN ratings r ON r.codigo = b.rating_code)"""

CATALOG_TITLES_SQL = TITLES_CTE + " SELECT * FROM titles"

TITLE_DIRECTORS_SQL = TITLES_CTE + """
SELECT DISTINCT b.id_titulo, p.id_persona FROM (SELECT id_titulo, unnest(directors) AS v FROM base) b
JOIN people p ON p.nombre_completo = b.v"""

TITLE_CAST_SQL = TITLES_CTE + """
SELECT b.id_titulo, p.id_persona, CAST(min(b.pos) AS INTEGER) AS orden_credito
FROM (SELECT id_titulo, unnest(cast_list) AS v, generate_subscripts(cast_list, 1) AS pos FROM base) b
JOIN people p ON p.nombre_completo = b.v GROUP BY ALL"""

TITLE_COUNTRIES_SQL = TITLES_CTE + """
SELECT b.id_titulo, p.id_pais, min(b.pos) = 1 AS es_primario
FROM (SELECT id_titulo, unnest(countries) AS v, generate_subscripts(countries, 1) AS pos FROM base) b
JOIN pais p ON p.nombre = b.v GROUP BY ALL"""

CHECK_NOT_NULL_TITLES_SQL = TITLES_CTE + """
SELECT 'show_id' AS column_name, count(*) FILTER (WHERE show_id IS NULL) AS n_null FROM titles
UNION ALL SELECT 'id_tipo', count(*) FILTER (WHERE id_tipo IS NULL) FROM titles
UNION ALL SELECT 'titulo', count(*) FILTER (WHERE titulo IS NULL) FROM titles
UNION ALL SELECT 'anio_estreno', count(*) FILTER (WHERE anio_estreno IS NULL) FROM titles"""

CHECK_UNIQUE_SHOW_ID_SQL = TITLES_CTE + """
SELECT show_id, count(*) AS n_rows FROM titles GROUP BY show_id HAVING count(*) > 1"""

CHECK_DOMAIN_TITLES_SQL = TITLES_CTE + """
SELECT id_titulo, 'year_range' AS rule FROM titles WHERE NOT (anio_estreno BETWEEN 1888 AND 2100)
UNION ALL SELECT id_titulo, 'duration_positive' FROM titles WHERE NOT (duracion_valor > 0)
UNION ALL SELECT id_titulo, 'duration_unit' FROM titles WHERE duracion_unidad NOT IN ('min', 'Season', 'Seasons')
UNION ALL SELECT id_titulo, 'title_length' FROM titles WHERE length(titulo) > 300
UNION ALL SELECT id_titulo, 'show_id_length' FROM titles WHERE length(show_id) > 20
UNION ALL SELECT id_titulo, 'small_int' FROM titles
  WHERE NOT coalesce(anio_estreno BETWEEN -32768 AND 32767, TRUE) OR NOT coalesce(duracion_valor BETWEEN -32768 AND 32767, TRUE)"""

TYPE_DELETE_BLOCKERS_SQL = TITLES_CTE + """
SELECT 'type' AS dimension, t.id_tipo AS id, count(x.id_titulo) AS n_titles, count(x.id_titulo) = 0 AS deletable
FROM types t LEFT JOIN titles x ON x.id_tipo = t.id_tipo GROUP BY ALL
UNION ALL
SELECT 'rating', r.id_clasificacion, count(x.id_titulo), count(x.id_titulo) = 0
FROM ratings r LEFT JOIN titles x ON x.id_clasificacion = r.id_clasificacion GROUP BY ALL"""

CHECK_CREDIT_REFERENCES_SQL = TITLES_CTE + f""",
c AS (SELECT credit_id, {_strip('show_id')} AS sid, {_strip('person_name')} AS pname FROM manual_credits),
flags AS (SELECT credit_id,
  EXISTS (SELECT 1 FROM titles t WHERE t.show_id = c.sid) AS has_title,
  EXISTS (SELECT 1 FROM people p WHERE p.nombre_completo = c.pname) AS has_person FROM c)
SELECT credit_id, CASE WHEN NOT has_title AND NOT has_person THEN 'both' WHEN NOT has_title THEN 'title' ELSE 'person' END AS missing
FROM flags WHERE NOT (has_title AND has_person)"""

DETECT_MULTIVALUED_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(count(*) FILTER (WHERE contains(\"{c}\", ','))::DOUBLE / nullif(count(\"{c}\"), 0), 0.0) AS comma_share, "
    f"coalesce(count(*) FILTER (WHERE contains(\"{c}\", ','))::DOUBLE / nullif(count(\"{c}\"), 0), 0.0) > 0.1 AS multivalued FROM title_rows"
    for c in ("show_id", "type", "title", "director", "cast", "country", "date_added", "rating", "duration",
              "listed_in", "description")
)


# The catalog's tables and bridges, for the edit jobs.
CATALOG_CTE = TITLES_CTE + """,
gen AS (SELECT row_number() OVER (ORDER BY v) AS id_genero, v AS nombre FROM (SELECT DISTINCT unnest(genres) AS v FROM base)),
dirs AS (SELECT DISTINCT b.id_titulo, p.id_persona FROM (SELECT id_titulo, unnest(directors) AS v FROM base) b
         JOIN people p ON p.nombre_completo = b.v),
castb AS (SELECT b.id_titulo, p.id_persona, CAST(min(b.pos) AS INTEGER) AS orden_credito
          FROM (SELECT id_titulo, unnest(cast_list) AS v, generate_subscripts(cast_list, 1) AS pos FROM base) b
          JOIN people p ON p.nombre_completo = b.v GROUP BY ALL),
tpais AS (SELECT b.id_titulo, p.id_pais, min(b.pos) = 1 AS es_primario
          FROM (SELECT id_titulo, unnest(countries) AS v, generate_subscripts(countries, 1) AS pos FROM base) b
          JOIN pais p ON p.nombre = b.v GROUP BY ALL),
tgen AS (SELECT DISTINCT b.id_titulo, g.id_genero FROM (SELECT id_titulo, unnest(genres) AS v FROM base) b
         JOIN gen g ON g.nombre = b.v)"""

APPLY_MANUAL_CREDITS_SQL = CATALOG_CTE + f""",
c AS (SELECT credit_id, {_strip('show_id')} AS sid, {_strip('person_name')} AS pname, role, credit_order FROM manual_credits),
r AS (SELECT c.*, t.id_titulo, p.id_persona FROM c JOIN titles t ON t.show_id = c.sid
      JOIN people p ON p.nombre_completo = c.pname WHERE c.role IN ('director', 'cast')),
added AS (SELECT role, id_titulo, id_persona,
          arg_max(credit_order, credit_id) FILTER (WHERE credit_order IS NOT NULL) AS new_order FROM r GROUP BY ALL),
existing AS (SELECT 'director' AS role, id_titulo, id_persona, CAST(NULL AS INTEGER) AS old_order FROM dirs
             UNION ALL SELECT 'cast', id_titulo, id_persona, orden_credito FROM castb)
SELECT role, id_titulo, id_persona,
       CAST(CASE WHEN role = 'cast' THEN coalesce(new_order, old_order) END AS INTEGER) AS orden_credito
FROM existing FULL JOIN added USING (role, id_titulo, id_persona)"""

RENAME_GENRES_CASCADE_SQL = CATALOG_CTE + """,
r AS (SELECT g.id_genero AS old_id, t.id_genero AS target_id FROM genre_renames x
      JOIN gen g ON g.nombre = x.old_name LEFT JOIN gen t ON t.nombre = x.new_name WHERE x.old_name <> x.new_name),
merges AS (SELECT old_id, min(target_id) AS target_id FROM r WHERE target_id IS NOT NULL GROUP BY old_id)
SELECT DISTINCT tg.id_titulo, coalesce(m.target_id, tg.id_genero) AS id_genero
FROM tgen tg LEFT JOIN merges m ON m.old_id = tg.id_genero"""

_REMOVED = f"""removed AS (SELECT id_titulo FROM titles
  WHERE show_id IN (SELECT {_strip('show_id')} FROM title_removals))"""

REMOVE_TITLES_CASCADE_SQL = CATALOG_CTE + ", " + _REMOVED + """
SELECT 'cat_tipos_contenido' AS table_name, (SELECT count(*) FROM types) AS n_before, (SELECT count(*) FROM types) AS n_after
UNION ALL SELECT 'cat_clasificaciones', (SELECT count(*) FROM ratings), (SELECT count(*) FROM ratings)
UNION ALL SELECT 'cat_paises', (SELECT count(*) FROM pais), (SELECT count(*) FROM pais)
UNION ALL SELECT 'cat_generos', (SELECT count(*) FROM gen), (SELECT count(*) FROM gen)
UNION ALL SELECT 'personas', (SELECT count(*) FROM people), (SELECT count(*) FROM people)
UNION ALL SELECT 'titulos', (SELECT count(*) FROM titles),
  (SELECT count(*) FROM titles WHERE id_titulo NOT IN (SELECT id_titulo FROM removed))
UNION ALL SELECT 'titulo_directores', (SELECT count(*) FROM dirs),
  (SELECT count(*) FROM dirs WHERE id_titulo NOT IN (SELECT id_titulo FROM removed))
UNION ALL SELECT 'titulo_actores', (SELECT count(*) FROM castb),
  (SELECT count(*) FROM castb WHERE id_titulo NOT IN (SELECT id_titulo FROM removed))
UNION ALL SELECT 'titulo_paises', (SELECT count(*) FROM tpais),
  (SELECT count(*) FROM tpais WHERE id_titulo NOT IN (SELECT id_titulo FROM removed))
UNION ALL SELECT 'titulo_generos', (SELECT count(*) FROM tgen),
  (SELECT count(*) FROM tgen WHERE id_titulo NOT IN (SELECT id_titulo FROM removed))"""

COMPACT_TITLE_IDS_SQL = TITLES_CTE + ", " + _REMOVED + """
SELECT id_titulo AS old_id, row_number() OVER (ORDER BY id_titulo) AS new_id
FROM titles WHERE id_titulo NOT IN (SELECT id_titulo FROM removed)"""

CATALOG_FLAT_VIEW_SQL = CATALOG_CTE + """,
ld AS (SELECT d.id_titulo, string_agg(DISTINCT p.nombre_completo, ', ' ORDER BY p.nombre_completo) AS v
       FROM dirs d JOIN people p USING (id_persona) GROUP BY 1),
lc AS (SELECT d.id_titulo, string_agg(DISTINCT p.nombre_completo, ', ' ORDER BY p.nombre_completo) AS v
       FROM castb d JOIN people p USING (id_persona) GROUP BY 1),
lp AS (SELECT d.id_titulo, string_agg(DISTINCT p.nombre, ', ' ORDER BY p.nombre) AS v
       FROM tpais d JOIN pais p USING (id_pais) GROUP BY 1),
lg AS (SELECT d.id_titulo, string_agg(DISTINCT g.nombre, ', ' ORDER BY g.nombre) AS v
       FROM tgen d JOIN gen g USING (id_genero) GROUP BY 1)
SELECT t.show_id, ty.nombre_tipo AS type, t.titulo AS title, ld.v AS director, lc.v AS "cast", lp.v AS country,
       t.fecha_agregado, t.anio_estreno AS release_year, r.codigo AS rating,
       CAST(t.duracion_valor AS VARCHAR) || ' ' || t.duracion_unidad AS duration, lg.v AS listed_in,
       t.descripcion AS description
FROM titles t JOIN types ty USING (id_tipo) LEFT JOIN ratings r USING (id_clasificacion)
LEFT JOIN ld USING (id_titulo) LEFT JOIN lc USING (id_titulo) LEFT JOIN lp USING (id_titulo) LEFT JOIN lg USING (id_titulo)"""

SALES_DEPENDENCY_CHECK_SQL = TYPED_LINES_CTE + """
SELECT 'invoice_no' AS lhs, 'customer_id' AS rhs, count(*) FILTER (WHERE k > 1) AS n_violating_groups,
       count(*) FILTER (WHERE k > 1) = 0 AS holds, 'partial' AS kind
  FROM (SELECT invoice_no, count(DISTINCT struct_pack(v := customer_id)) AS k FROM kept GROUP BY ALL)
UNION ALL SELECT 'invoice_no', 'invoice_date', count(*) FILTER (WHERE k > 1), count(*) FILTER (WHERE k > 1) = 0, 'partial'
  FROM (SELECT invoice_no, count(DISTINCT struct_pack(v := invoice_date)) AS k FROM kept GROUP BY ALL)
UNION ALL SELECT 'stock_code', 'description', count(*) FILTER (WHERE k > 1), count(*) FILTER (WHERE k > 1) = 0, 'partial'
  FROM (SELECT stock_code, count(DISTINCT struct_pack(v := description)) AS k FROM kept GROUP BY ALL)
UNION ALL SELECT 'customer_id', 'country', count(*) FILTER (WHERE k > 1), count(*) FILTER (WHERE k > 1) = 0, 'transitive'
  FROM (SELECT customer_id, count(DISTINCT struct_pack(v := country)) AS k FROM kept GROUP BY ALL)
UNION ALL SELECT 'invoice_no,stock_code', 'quantity', count(*) FILTER (WHERE k > 1), count(*) FILTER (WHERE k > 1) = 0, 'full'
  FROM (SELECT invoice_no, stock_code, count(DISTINCT struct_pack(v := quantity)) AS k FROM kept GROUP BY ALL)
UNION ALL SELECT 'invoice_no,stock_code', 'unit_price', count(*) FILTER (WHERE k > 1), count(*) FILTER (WHERE k > 1) = 0, 'full'
  FROM (SELECT invoice_no, stock_code, count(DISTINCT struct_pack(v := unit_price)) AS k FROM kept GROUP BY ALL)"""

SALES_REDUNDANCY_REPORT_SQL = """WITH """ + TYPED_LINES_CTE[len("WITH "):] + """,
n AS (SELECT (SELECT count(*) FROM typed) AS orig,
  (SELECT count(DISTINCT country) FROM kept) AS countries,
  (SELECT count(DISTINCT customer_id) FROM kept) AS customers,
  (SELECT count(DISTINCT stock_code) FROM kept) AS products,
  (SELECT count(DISTINCT invoice_no) FROM kept) AS invoices,
  (SELECT count(*) FROM kept) AS items),
per AS (
  SELECT 'original' AS table_name, orig AS n_rows, 8 AS n_columns FROM n
  UNION ALL SELECT 'countries', countries, 2 FROM n UNION ALL SELECT 'customers', customers, 2 FROM n
  UNION ALL SELECT 'products', products, 2 FROM n UNION ALL SELECT 'invoices', invoices, 3 FROM n
  UNION ALL SELECT 'invoice_items', items, 5 FROM n)
SELECT table_name, n_rows, n_columns, n_rows * n_columns AS n_cells, CAST(NULL AS DOUBLE) AS reduction_pct FROM per
UNION ALL
SELECT 'total', sum(n_rows), NULL, sum(n_rows * n_columns),
       (1 - sum(n_rows * n_columns) / (SELECT orig * 8 FROM n)) * 100
FROM per WHERE table_name <> 'original'"""

def _intake_sql() -> str:
    return """WITH """ + _STAYS + """,
ins AS (SELECT row_number() OVER (ORDER BY min(src_line)) AS id_aseguradora, source FROM stays GROUP BY source),
mx AS (SELECT count(DISTINCT patient_id) AS m FROM stays)
SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY intake_id) AS id_paciente, first_name AS nombre,
       last_name AS apellido, birth_date AS fecha_nacimiento, gender AS genero, phone AS telefono, email,
       ins.id_aseguradora, nss AS nss_seguro
FROM patient_intake i LEFT JOIN ins ON ins.source = i.insurer_name"""


# ---------------------------------------------------------------- encounters

_STAYS = """stays AS (SELECT src_line, patient_id, hospital_id, icu_id,
  coalesce(apache_3j_bodysystem, 'Medicina General') AS body,
  coalesce(icu_admit_source, 'Particular') AS source,
  coalesce(icu_id, 999) AS unit,
  coalesce(CAST(trunc(age) AS INTEGER), 40) AS age_years,
  CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'O' END AS genero
  FROM icu_rows)"""

ENC_SPECIALTIES_SQL = f"""WITH {_STAYS}
SELECT row_number() OVER (ORDER BY min(src_line)) AS id_especialidad, body AS nombre_especialidad
FROM stays GROUP BY body"""

ENC_INSURERS_SQL = f"""WITH {_STAYS}
SELECT row_number() OVER (ORDER BY min(src_line)) AS id_aseguradora, source AS nombre_aseguradora,
       '555-000-0000' AS telefono_contacto
FROM stays GROUP BY source"""

ENC_ROOMS_SQL = f"""WITH {_STAYS}
SELECT row_number() OVER (ORDER BY min(src_line)) AS id_habitacion, 'Hab-' || CAST(unit AS VARCHAR) AS numero_habitacion,
       'UCI' AS tipo_habitacion, 'Ocupada' AS estado_habitacion
FROM stays GROUP BY unit"""

ENC_PATIENTS_SQL = f"""WITH {_STAYS},
ins AS (SELECT row_number() OVER (ORDER BY min(src_line)) AS id_aseguradora, source FROM stays GROUP BY source),
firsts AS (SELECT patient_id, min(src_line) AS s,
           arg_min(struct_pack(a := age_years, g := genero, src := source), src_line) AS k
           FROM stays GROUP BY patient_id)
SELECT row_number() OVER (ORDER BY s) AS id_paciente, 'Paciente' AS nombre, 'ID_' || patient_id AS apellido,
       make_date(2026 - k.a, 1, 1) AS fecha_nacimiento, k.g AS genero, '555-987-6543' AS telefono,
       'paciente_' || patient_id || '@mail.com' AS email, ins.id_aseguradora, 'NSS-' || patient_id AS nss_seguro
FROM firsts LEFT JOIN ins ON ins.source = k.src"""

ENC_DOCTORS_SQL = f"""WITH {_STAYS},
spec AS (SELECT row_number() OVER (ORDER BY min(src_line)) AS id_especialidad, body FROM stays GROUP BY body),
firsts AS (SELECT hospital_id, min(src_line) AS s, arg_min(body, src_line) AS body FROM stays GROUP BY hospital_id)
SELECT row_number() OVER (ORDER BY s) AS id_medico, 'Médico' AS nombre, 'Hosp_' || hospital_id AS apellido,
       'CED-' || hospital_id AS cedula_profesional, spec.id_especialidad, '555-123-4567' AS telefono,
       'med_' || hospital_id || '@hospital.com' AS email
FROM firsts LEFT JOIN spec USING (body)"""

FACTORIZE_ICU_UNITS_SQL = """WITH codes AS (
  SELECT icu_id, row_number() OVER (ORDER BY min(src_line)) AS code FROM icu_rows GROUP BY icu_id)
SELECT r.src_line, r.icu_id, c.code FROM icu_rows r JOIN codes c ON r.icu_id IS NOT DISTINCT FROM c.icu_id"""

FIRST_ENCOUNTERS_SQL = "SELECT * FROM icu_rows ORDER BY src_line LIMIT 5000"

PATIENT_STAY_CONFLICTS_SQL = f"""WITH {_STAYS}
SELECT patient_id, count(*) AS n_stays, count(DISTINCT age_years) AS n_ages, count(DISTINCT genero) AS n_genders,
       arg_min(age_years, src_line) AS kept_age, arg_min(genero, src_line) AS kept_gender
FROM stays GROUP BY patient_id HAVING count(DISTINCT age_years) > 1 OR count(DISTINCT genero) > 1"""

ENC_PRESCRIPTION_DETAILS_SQL = """
SELECT row_number() OVER (ORDER BY src_line) AS id_detalle, row_number() OVER (ORDER BY src_line) AS id_receta,
       1 AS id_medicamento, '500 mg' AS dosis, 'Cada 8 horas' AS frecuencia, 5 AS duracion_dias FROM icu_rows"""


_CATALOG_COUNTED = {
    "cat_tipos_contenido": "types", "cat_clasificaciones": "ratings", "cat_paises": "pais",
    "cat_generos": "gen", "personas": "people", "titulos": "titles", "titulo_directores": "dirs",
    "titulo_actores": "castb", "titulo_paises": "tpais", "titulo_generos": "tgen",
}

NORMALIZE_CATALOG_SQL = CATALOG_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {cte}) AS n_rows" for name, cte in _CATALOG_COUNTED.items()
)

_FLAT_COUNT = "(SELECT count(*) FROM titles WHERE id_tipo IS NOT NULL)"

CATALOG_INTEGRITY_COUNTS_SQL = CATALOG_CTE + "\n" + " UNION ALL ".join(
    [f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {cte}) AS n_rows, TRUE AS present"
     for name, cte in _CATALOG_COUNTED.items()]
    + [f"SELECT 'v_titulos_planos', {_FLAT_COUNT}, TRUE"]
)

NORMALIZE_SALES_SQL = TYPED_LINES_CTE + """
SELECT 'typed_lines' AS table_name, (SELECT count(*) FROM typed) AS n_rows
UNION ALL SELECT 'countries', (SELECT count(DISTINCT country) FROM kept)
UNION ALL SELECT 'customers', (SELECT count(DISTINCT customer_id) FROM kept)
UNION ALL SELECT 'products', (SELECT count(DISTINCT stock_code) FROM kept)
UNION ALL SELECT 'invoices', (SELECT count(DISTINCT invoice_no) FROM kept)
UNION ALL SELECT 'invoice_items', (SELECT count(*) FROM kept)"""

ATOMIC_PUBLISH_SQL = TYPED_LINES_CTE + """
SELECT 'countries' AS table_name, (SELECT count(DISTINCT country) FROM kept) AS n_rows
UNION ALL SELECT 'customers', (SELECT count(DISTINCT customer_id) FROM kept)
UNION ALL SELECT 'products', (SELECT count(DISTINCT stock_code) FROM kept)
UNION ALL SELECT 'invoices', (SELECT count(DISTINCT invoice_no) FROM kept)
UNION ALL SELECT 'invoice_items', (SELECT count(*) FROM kept)"""

CHECK_FOREIGN_KEYS_SALES_SQL = SALES_CUSTOMERS_SQL.replace(
    "SELECT f.customer_id, c.country_id FROM firsts f LEFT JOIN countries c ON f.country = c.country",
    """, cust AS (SELECT f.customer_id, c.country_id FROM firsts f LEFT JOIN countries c ON f.country = c.country),
inv AS (SELECT invoice_no, arg_min(struct_pack(c := customer_id), src_line).c AS customer_id
        FROM kept WHERE invoice_no IS NOT NULL GROUP BY invoice_no),
prod AS (SELECT DISTINCT stock_code FROM kept WHERE stock_code IS NOT NULL)
SELECT 'customers' AS child_table, 'country_id' AS column_name, CAST(country_id AS VARCHAR) AS key_value, count(*) AS n_rows
  FROM cust WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM countries) GROUP BY ALL
UNION ALL SELECT 'invoices', 'customer_id', CAST(customer_id AS VARCHAR), count(*)
  FROM inv WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cust) GROUP BY ALL
UNION ALL SELECT 'invoice_items', 'invoice_no', invoice_no, count(*)
  FROM kept WHERE invoice_no IS NOT NULL AND invoice_no NOT IN (SELECT invoice_no FROM inv) GROUP BY ALL
UNION ALL SELECT 'invoice_items', 'stock_code', stock_code, count(*)
  FROM kept WHERE stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM prod) GROUP BY ALL""",
)


def _encounter_counts(with_present: bool = False) -> str:
    names = [
        ("cat_especialidades", "count(DISTINCT body)"), ("cat_aseguradoras", "count(DISTINCT source)"),
        ("cat_habitaciones", "count(DISTINCT unit)"), ("cat_medicamentos", "max(4)"),
        ("medicos", "count(DISTINCT hospital_id)"), ("pacientes", "count(DISTINCT patient_id)"),
        ("citas_medicas", "count(*)"), ("ingresos_hospitalarios", "count(*)"), ("historiales_clinicos", "count(*)"),
        ("recetas_medicas", "count(*)"), ("detalles_recetas", "count(*)"),
    ]
    return f"WITH {_STAYS} " + " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, CAST({e} AS BIGINT) AS n_rows FROM stays" for n, e in names
    )


PATIENT_DOCTOR_PAIRS_SQL = f"""WITH {_STAYS}
SELECT 1 AS id_paciente, 1 AS id_medico WHERE EXISTS (SELECT 1 FROM stays)"""


def _cell_reduction_sql(counts_sql: str, original_table: str, original_width: int, widths: dict[str, int]) -> str:
    """Cell report over per-table row counts (table_name, n_rows) and declared widths."""
    values = ", ".join(f"('{n}', {w})" for n, w in widths.items())
    return f"""WITH counts AS ({counts_sql}),
w(table_name, n_columns) AS (VALUES {values}),
per AS (
  SELECT 'original' AS table_name, (SELECT count(*) FROM {original_table}) AS n_rows, {original_width} AS n_columns
  UNION ALL SELECT c.table_name, c.n_rows, w.n_columns FROM counts c JOIN w USING (table_name))
SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_columns AS INT) AS n_columns,
       CAST(n_rows * n_columns AS BIGINT) AS n_cells, CAST(NULL AS DOUBLE) AS reduction_pct FROM per
UNION ALL
SELECT 'total', CAST(sum(n_rows) AS BIGINT), NULL, CAST(sum(n_rows * n_columns) AS BIGINT),
       (1 - sum(n_rows * n_columns) / (SELECT n_rows * n_columns FROM per WHERE table_name = 'original')) * 100
FROM per WHERE table_name <> 'original'"""


# Column count of each catalog table.
CATALOG_WIDTHS = {
    "cat_tipos_contenido": 3, "cat_clasificaciones": 3, "cat_paises": 2, "cat_generos": 2, "personas": 2,
    "titulos": 10, "titulo_directores": 2, "titulo_actores": 3, "titulo_paises": 3, "titulo_generos": 2,
}
# Column count of each encounter table.
ENCOUNTER_WIDTHS = {
    "cat_especialidades": 2, "cat_aseguradoras": 3, "cat_habitaciones": 4, "cat_medicamentos": 4,
    "medicos": 7, "pacientes": 9, "citas_medicas": 6, "ingresos_hospitalarios": 6,
    "historiales_clinicos": 6, "recetas_medicas": 3, "detalles_recetas": 6,
}


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "sales_typed_lines": SALES_TYPED_LINES_SQL,
        "sales_countries": SALES_COUNTRIES_SQL,
        "sales_customers": SALES_CUSTOMERS_SQL,
        "sales_products": SALES_PRODUCTS_SQL,
        "sales_invoices": SALES_INVOICES_SQL,
        "sales_invoice_items": SALES_INVOICE_ITEMS_SQL,
        "sales_line_key_check": SALES_LINE_KEY_CHECK_SQL,
        "customer_country_conflicts": CUSTOMER_COUNTRY_CONFLICTS_SQL,
        "sales_rejected_lines": SALES_REJECTED_LINES_SQL,
        "catalog_countries": CATALOG_COUNTRIES_SQL,
        "catalog_genres": CATALOG_GENRES_SQL,
        "catalog_people": CATALOG_PEOPLE_SQL,
        "catalog_types": CATALOG_TYPES_SQL,
        "catalog_ratings": CATALOG_RATINGS_SQL,
        "split_list_items": SPLIT_LIST_ITEMS_SQL,
        "title_genres": TITLE_GENRES_SQL,
        "catalog_titles": CATALOG_TITLES_SQL,
        "title_directors": TITLE_DIRECTORS_SQL,
        "title_cast": TITLE_CAST_SQL,
        "title_countries": TITLE_COUNTRIES_SQL,
        "check_not_null_titles": CHECK_NOT_NULL_TITLES_SQL,
        "check_unique_show_id": CHECK_UNIQUE_SHOW_ID_SQL,
        "check_domain_titles": CHECK_DOMAIN_TITLES_SQL,
        "type_delete_blockers": TYPE_DELETE_BLOCKERS_SQL,
        "check_credit_references": CHECK_CREDIT_REFERENCES_SQL,
        "detect_multivalued": DETECT_MULTIVALUED_SQL,
        "apply_manual_credits": APPLY_MANUAL_CREDITS_SQL,
        "rename_genres_cascade": RENAME_GENRES_CASCADE_SQL,
        "remove_titles_cascade": REMOVE_TITLES_CASCADE_SQL,
        "compact_title_ids": COMPACT_TITLE_IDS_SQL,
        "catalog_flat_view": CATALOG_FLAT_VIEW_SQL,
        "sales_redundancy_report": SALES_REDUNDANCY_REPORT_SQL,
        "intake_patient_insert": _intake_sql(),
        "normalize_catalog": NORMALIZE_CATALOG_SQL,
        "catalog_integrity_counts": CATALOG_INTEGRITY_COUNTS_SQL,
        "load_catalog_tables": CATALOG_INTEGRITY_COUNTS_SQL,
        "normalize_sales": NORMALIZE_SALES_SQL,
        "normalize_encounters": _encounter_counts(),
        "load_encounter_tables": _encounter_counts(),
        "patient_doctor_pairs": PATIENT_DOCTOR_PAIRS_SQL,
        "catalog_redundancy_report": _cell_reduction_sql(NORMALIZE_CATALOG_SQL, "title_rows", 12, CATALOG_WIDTHS),
        "encounters_redundancy_report": _cell_reduction_sql(_encounter_counts(), "icu_rows", 13, ENCOUNTER_WIDTHS),
        "enc_specialties": ENC_SPECIALTIES_SQL,
        "enc_insurers": ENC_INSURERS_SQL,
        "enc_rooms": ENC_ROOMS_SQL,
        "enc_patients": ENC_PATIENTS_SQL,
        "enc_doctors": ENC_DOCTORS_SQL,
        "factorize_icu_units": FACTORIZE_ICU_UNITS_SQL,
        "first_encounters": FIRST_ENCOUNTERS_SQL,
        "patient_stay_conflicts": PATIENT_STAY_CONFLICTS_SQL,
        "enc_prescription_details": ENC_PRESCRIPTION_DETAILS_SQL,
    }
