-- Each distinct "text" of the table "time_texts" with its time, null unless it is in one of the feeds' forms.
SELECT DISTINCT text,
       if(regexp_full_match(text, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?'),
          try_cast(regexp_replace(text, '^(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2') AS TIMESTAMP), NULL) AS time
FROM time_texts
