WITH q AS (
  SELECT o.questionid, list(o.optiontext ORDER BY o.orderid, o.optionid) AS labels
  FROM quiz_option o JOIN quiz_question qq ON qq.questionid = o.questionid AND qq.typeid = 2
  GROUP BY o.questionid
),
c AS (
  SELECT questionid, labels,
         list_bool_and(list_transform(labels, lambda x: regexp_matches(x, '[0-9]')))
           AND list_bool_or(list_transform(labels, lambda x: NOT regexp_matches(x, '[a-zA-Z]'))) AS numeric,
         list_transform(labels, lambda x: TRY_CAST(regexp_extract(x, '([0-9]+)', 1) AS BIGINT)) AS firsts,
         upper(labels[1]) AS first_label,
         list_transform(labels, lambda x: upper(x)) AS up
  FROM q
),
f AS (
  SELECT *,
    CASE WHEN numeric THEN 'numeric'
         WHEN list_bool_or(list_transform(up, lambda x: x LIKE '%AGREE%' OR x LIKE '%ACUERDO%')) THEN 'agree'
         WHEN list_bool_or(list_transform(up, lambda x: x LIKE '%CLEAR%')) THEN 'clear'
         WHEN list_bool_or(list_transform(up, lambda x: x LIKE '%EASY%' OR x LIKE '%DIFFICULT%' OR x LIKE '%HARD%')) THEN 'easy'
         WHEN list_bool_or(list_transform(up, lambda x: x LIKE '%RELEVANT%')) THEN 'relevant'
         WHEN list_bool_or(list_transform(up, lambda x: x LIKE '%VALUABLE%')) THEN 'valuable'
         WHEN list_bool_or(list_transform(up, lambda x: x LIKE '%LIKELY%')) THEN 'likely'
    END AS family
  FROM c
)
SELECT questionid, CASE WHEN family IS NULL THEN 'not scale' ELSE 'scale' END AS scale_type, family,
       CAST(CASE
         WHEN family = 'numeric' THEN CASE WHEN firsts = list_sort(firsts) THEN 1 ELSE -1 END
         WHEN family = 'agree' THEN CASE WHEN first_label LIKE '%NOT AGREE%' OR first_label LIKE '%DISAGREE%' OR first_label LIKE '%DESACUERDO%' THEN 1 ELSE -1 END
         WHEN family = 'clear' THEN CASE WHEN first_label LIKE '%NOT CLEAR%' OR first_label LIKE '%UNCLEAR%' THEN 1 ELSE -1 END
         WHEN family = 'easy' THEN CASE WHEN first_label LIKE '%DIFFICULT%' OR first_label LIKE '%HARD%' OR first_label LIKE '%NOT EASY%' THEN 1 ELSE -1 END
         WHEN family = 'relevant' THEN CASE WHEN first_label LIKE '%NOT RELEVANT%' OR first_label LIKE '%IRRELEVANT%' THEN 1 ELSE -1 END
         WHEN family = 'valuable' THEN CASE WHEN first_label LIKE '%NOT VALUABLE%' OR first_label LIKE '%UNVALUABLE%' THEN 1 ELSE -1 END
         WHEN family = 'likely' THEN CASE WHEN first_label LIKE '%NOT LIKELY%' OR first_label LIKE '%UNLIKELY%' THEN 1 ELSE -1 END
         ELSE 0 END AS INTEGER) AS polarity
FROM f
