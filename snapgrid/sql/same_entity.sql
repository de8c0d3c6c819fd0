e.code IS NOT DISTINCT FROM x.code AND e.name IS NOT DISTINCT FROM x.name
        AND e.sector IS NOT DISTINCT FROM x.sector
