WITH {{combinations}}
{{pivoted}}
