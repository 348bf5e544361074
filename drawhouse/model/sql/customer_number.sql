CASE WHEN raw.customernumber SIMILAR TO '[0-9]{1,18}' THEN raw.customernumber::BIGINT END
